"""Quality rules as weak supervision: each rule votes or abstains, and rule accuracies are learnt without labels.

Documents are processed row by row with built-in Spark functions, so no text is shuffled. For the label model see
Dawid and Skene (1979) and Ratner et al., "Data programming" (2016).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapledger.llm.texts import sanitize_text
from lapledger.workspace import materialize

# A corpus's votes aggregate to at most 3 ** MAX_RULES distinct patterns.
MAX_RULES = 12
# Prior probabilities that a rule votes correctly, abstains or votes incorrectly.
_VOTE_PRIORS = {1: 0.45, 0: 0.45, -1: 0.1}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et la le les par pour que qui sur un une
    con del el es las los para por se una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A labelling function over text metrics: -1 if the SQL condition ``bad`` holds, else 1 if ``good`` does, else 0."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 3 * sqrt(n_words)"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    Rule(
        "stop_words", bad="n_words >= 50 AND n_stop_words < 2", good="n_stop_words >= 4"
    ),
    Rule(
        "sentences",
        bad="n_words >= 50 AND n_sentences < 0.01 * n_words",
        good="n_sentences > 0.025 * n_words",
    ),
    Rule(
        "line_ends",
        bad="n_closed_lines < 0.3 * n_lines",
        good="n_closed_lines > 0.7 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each rule's vote probabilities given a good or a bad document.

    Accuracy is modelled per class because most documents are good: a rule that always votes good is usually correct
    but carries no information.
    """

    prior: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    @classmethod
    def fit(
        cls,
        patterns: Sequence[tuple[Sequence[int], int]],
        n_rules: int,
        smoothing: float = 0.01,
        tolerance: float = 1e-7,
        max_iterations: int = 500,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over (vote pattern, document count) pairs.

        Each class is smoothed with pseudo-counts that follow the vote priors and total a ``smoothing`` fraction of the
        corpus. This identifies the good class and stops rules that always agree from reaching perfect accuracy,
        regardless of corpus size.
        """
        n_docs = sum(count for _, count in patterns)
        pseudo_count = max(1.0, smoothing * n_docs)

        def estimate_vote_probs(
            weights: list[float], correct_vote: int
        ) -> list[dict[int, float]]:
            vote_counts = [
                {
                    vote * correct_vote: pseudo_count * prob
                    for vote, prob in _VOTE_PRIORS.items()
                }
                for _ in range(n_rules)
            ]
            for (votes, _), weight in zip(patterns, weights):
                for rule_counts, vote in zip(vote_counts, votes):
                    rule_counts[vote] += weight
            total = pseudo_count + sum(weights)
            return [
                {vote: weight / total for vote, weight in rule_counts.items()}
                for rule_counts in vote_counts
            ]

        model, posteriors = cls(
            0.5, estimate_vote_probs([], 1), estimate_vote_probs([], -1)
        ), [0.5] * len(patterns)
        for _ in range(max_iterations):
            bias, log_ratios = model.log_odds()
            logits = (
                bias + sum(table[vote] for table, vote in zip(log_ratios, votes))
                for votes, _ in patterns
            )
            previous, posteriors = posteriors, [
                1 / (1 + math.exp(-logit)) for logit in logits
            ]
            good = [count * prob for (_, count), prob in zip(patterns, posteriors)]
            bad = [count * (1 - prob) for (_, count), prob in zip(patterns, posteriors)]
            model = cls(
                (pseudo_count + sum(good)) / (2 * pseudo_count + n_docs),
                estimate_vote_probs(good, 1),
                estimate_vote_probs(bad, -1),
            )
            if math.dist(previous, posteriors) < tolerance:
                break
        return model

    @property
    def accuracies(self) -> list[float]:
        """The accuracy of each rule, excluding abstentions."""

        def get_outcome_probs(sign: int) -> list[float]:
            tables = zip(self.if_good, self.if_bad)
            return [
                self.prior * good[sign] + (1 - self.prior) * bad[-sign]
                for good, bad in tables
            ]

        return [
            correct / (correct + wrong)
            for correct, wrong in zip(get_outcome_probs(1), get_outcome_probs(-1))
        ]

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        tables = zip(self.if_good, self.if_bad)
        log_ratios = [
            {vote: math.log(good[vote] / bad[vote]) for vote in good}
            for good, bad in tables
        ]
        return math.log(self.prior / (1 - self.prior)), log_ratios

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        bias, log_ratios = self.log_odds()
        terms = (
            lit([table[-1], table[0], table[1]])[votes[i] + 1]
            for i, table in enumerate(log_ratios)
        )
        return 1 / (1 + exp(-sum(terms, lit(bias))))


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each row's ``doc_id``, metrics, ``votes`` and ``quality`` probability, and the model fitted to all rows.

    Null text is treated as empty, so all its metrics are 0. Duplicate rows and null ids get no special handling, and
    other columns are ignored. If all rules abstain, the probability is the corpus's fraction of good documents. An
    empty table leaves the model at its priors.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    with_votes = materialize(compute_text_metrics(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = LabelModel.fit(
        sorted(with_votes.groupBy("votes").count().collect()), len(rules)
    )
    return with_votes.withColumn("quality", model.posterior(col("votes"))), model


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the metrics used by the rules. Words are split on ASCII whitespace only."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", sanitize_text().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    tokenized = tokenized.withColumn("windows", _sorted_trigrams(words))
    tokenized = tokenized.withColumn(
        "repeats", _repeated_trigram_positions(col("windows"))
    )
    covered_positions = flatten(
        transform("repeats", lambda pos: array(pos, pos + 1, pos + 2))
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(covered_positions)),
        "n_lines": size(lines),
        "n_closed_lines": size(
            F.filter(lines, lambda line: right(line, lit(4)).rlike(r"[.!?]\W{0,1}\s*$"))
        ),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(array_intersect(words, lit(_STOP_WORDS))),
        # Words containing anything but letters, digits and ordinary punctuation, or with doubled punctuation.
        "n_odd_words": count_matches(
            rf"(?:[\p{{S}}#*%&@_\\]|[!?]{{2}})[^{_WHITESPACE_CHARS}]*"
        ),
        "n_letters": length(text) - count_matches(r"[^\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_sentences": count_matches(r"[.!?](?<=\p{L}.)(?:\s+\p{Lu}|\s*$)"),
    }
    return tokenized.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions. Sorting makes duplicates adjacent in O(n log n)."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("place"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _repeated_trigram_positions(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["words"].isin(
            get(trigrams, index - 1)["words"], get(trigrams, index + 1)["words"]
        )

    return F.filter(trigrams, is_duplicate)["place"]
