"""Toxicity scoring with a lexicon learned from labels, fuzzy matching and context-based weighting."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    lit,
    log,
    log1p,
    xxhash64,
)

from lapledger.llm.abuse_scan import EVIDENCE_SCHEMA, AbuseScanner, plain_words
from lapledger.llm.fuzzy_lexicon import NO_TERM, STEM_MARK
from lapledger.llm.texts import (
    SLICE_SIZE,
    Words,
    to_list_array,
    get_run_offsets,
    slice_batches,
    sliced_udf,
    sanitize_text,
)
from lapledger.workspace import Folder, materialize

# Common English insults that seed the lexicon before training.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag stupid".split()
)

_STEM_LENGTHS = (4, 5, 6, 7)
# Prior bias and weights for log(1 + abuse) and log(1 + peak), chosen so one plain insult scores as barely toxic.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse scanner and the logistic calibration coefficients that map its evidence to a probability."""

    scanner: AbuseScanner = AbuseScanner(SEED_TERMS, (1.0,) * len(SEED_TERMS))
    scale: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = SEED_TERMS,
        max_examples: int = 100_000,
        max_words: int = 50_000,
    ) -> "ToxicityModel":
        """Learn the lexicon, its false positives and the calibration from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Trains on at most ``max_examples`` labelled documents, sampled by ID hash. Each learned word list is capped
        at ``max_words``. Null labels and IDs are ignored, and conflicting labels for an ID resolve to toxic.
        Without labels, the model falls back to the seed terms and prior coefficients.
        """
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
        )
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        examples = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        with Folder.temporary(docs.sparkSession) as temp_dir:
            examples = materialize(examples.drop("doc_id"), temp_dir)
            counts = examples.mapInArrow(
                _count_word_forms, "form string, toxic long, clean long"
            ).groupBy("form")
            counts = materialize(
                counts.agg(
                    F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
                ),
                temp_dir,
            )
            lexicon = dict.fromkeys(seed_terms, 1.0) | _learn_terms(
                examples, counts, max_words
            )
            scanner = AbuseScanner(tuple(lexicon), tuple(lexicon.values()))
            scanner = replace(
                scanner, ordinary=_find_false_positive_words(scanner, counts, max_words)
            )
            evidence = examples.select(
                "toxic", _scan_for_evidence(scanner).alias("found")
            )
            evidence_counts = (
                evidence.groupBy("found.abuse", "found.peak", "toxic").count().collect()
            )
        return cls(
            scanner,
            _fit_calibration(np.array(sorted(evidence_counts), float).reshape(-1, 4)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, and supporting evidence (see ``AbuseScanner.evidence``).

        The score depends only on the text, which is scanned in full so insults in long texts are not missed. Null
        and empty texts get the lowest score. Duplicate rows and null IDs are scored normally; other columns are
        ignored. Requires no shuffle.
        """
        bias, abuse_weight, peak_weight = self.scale
        logit = (
            bias
            + abuse_weight * log1p("found.abuse")
            + peak_weight * log1p("found.peak")
        )
        evidence = docs.select(
            "doc_id", _scan_for_evidence(self.scanner).alias("found")
        )
        return evidence.select(
            "doc_id", (1 / (1 + exp(-logit))).alias("score"), "found.*"
        )


def _scan_for_evidence(scanner: AbuseScanner) -> Column:
    return sliced_udf(scanner.evidence, EVIDENCE_SCHEMA)(sanitize_text())


def _learn_terms(
    examples: DataFrame,
    counts: DataFrame,
    max_words: int,
    min_precision: float = 0.7,
    min_llr: float = 6.0,
) -> dict[str, float]:
    """Select words and stems that predict toxicity, each weighted by a conservative estimate of its precision.

    Any rare word in a heavily duplicated toxic text looks predictive. A term must therefore also rank in the top
    two of at least one toxic text, which excludes such words because the real insults in that text outrank them.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_total, clean_total = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    precision = toxic / (toxic + clean)
    # Log-likelihood ratio (LLR) against the null hypothesis that the form's toxic rate equals the base rate.
    llr = toxic * log(precision / base_rate) + coalesce(
        clean * log((1 - precision) / (1 - base_rate)), lit(0)
    )
    predictive_forms = counts.filter(
        (precision >= max(min_precision, base_rate)) & (llr >= min_llr)
    )
    ranked_forms = predictive_forms.orderBy(
        llr.desc(), col("form").endswith(STEM_MARK), F.length("form").desc(), "form"
    )
    candidates = list(_prune_redundant_stems(ranked_forms.limit(max_words).collect()))

    top_ranks_udf = sliced_udf(
        partial(_top_candidate_ranks, [row.form for row in candidates]), "array<int>"
    )
    top_ranks = (
        examples.filter("toxic")
        .select(top_ranks_udf(col("text")).alias("ranks"))
        .distinct()
    )
    ranks = sorted({rank for row in top_ranks.collect() for rank in row.ranks})
    return {
        row.form: row.toxic / (row.toxic + row.clean + 2)
        for row in (candidates[rank] for rank in ranks)
    }


def _prune_redundant_stems(
    ranked_forms: Sequence[Row], min_gain: float = 1.1
) -> Iterator[Row]:
    """Drop stems whose toxic matches nearly all come from one higher-ranked form, e.g. ``lose*`` from "loser"."""
    covered_counts: Counter[str] = Counter()
    for row in ranked_forms:
        if row.toxic >= min_gain * covered_counts[row.form]:
            yield row
        for stem in (
            row.form[:length] + STEM_MARK
            for length in _STEM_LENGTHS
            if length < len(row.form)
        ):
            covered_counts[stem] = max(covered_counts[stem], row.toxic)


def _find_false_positive_words(
    scanner: AbuseScanner, counts: DataFrame, max_words: int
) -> tuple[str, ...]:
    """Return words that the scanner matches but that occur in more clean texts than toxic ones."""
    is_matched = sliced_udf(
        lambda words: pa.array(scanner.match(words)[0] != NO_TERM), "boolean"
    )
    benign_words = counts.filter(
        ~col("form").endswith(STEM_MARK) & (col("clean") > col("toxic"))
    )
    false_positives = (
        benign_words.filter(is_matched(col("form")))
        .orderBy(desc("clean"), "form")
        .limit(max_words)
    )
    return tuple(row.form for row in false_positives.collect())


def _fit_calibration(
    evidence_counts: np.ndarray, l2_penalty: float = 1.0, num_iterations: int = 50
) -> tuple[float, ...]:
    """Fit a logistic regression on (abuse, peak, label, count) rows, L2-regularized towards the prior coefficients."""
    features = np.column_stack(
        [np.ones(len(evidence_counts)), np.log1p(evidence_counts[:, :2])]
    )
    labels = evidence_counts[:, 2]
    counts = evidence_counts[:, 3]
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(num_iterations):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = (counts * (probs - labels)) @ features + l2_penalty * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * (counts * probs * (1 - probs))) @ features
            + l2_penalty * np.eye(3),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _expand_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary plus one stem array per stem length, null where the word is no longer than the stem."""
    lengths = pc.utf8_length(vocabulary)
    null_value = pa.scalar(None, vocabulary.type)
    stems = (
        (length, pc.utf8_replace_slice(vocabulary, length, 1 << 31, STEM_MARK))
        for length in _STEM_LENGTHS
    )
    return [
        vocabulary,
        *(
            pc.if_else(pc.greater(lengths, length), stem, null_value)
            for length, stem in stems
        ),
    ]


def _sorted_text_value_pairs(
    words: Words, vocab_values: pa.Array, *, distinct: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, value) pairs, as two arrays, for all words with a non-null value."""
    values = words.spread(vocab_values.fill_null(-1))
    pairs = np.sort((words.text_numbers << 32 | values)[values >= 0])
    return np.divmod(pairs[get_run_offsets(pairs)[:-1]] if distinct else pairs, 1 << 32)


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem, per slice."""
    for batch in slice_batches(batches, "text", 2 * SLICE_SIZE):
        words = plain_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for forms in map(pc.dictionary_encode, _expand_word_forms(words.vocabulary)):
            text_idx, form_idx = _sorted_text_value_pairs(
                words, forms.indices, distinct=True
            )
            counts = np.bincount(
                2 * form_idx + is_toxic[text_idx], minlength=2 * len(forms.dictionary)
            )
            yield pa.record_batch(
                {"form": forms.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
            )


def _top_candidate_ranks(candidates: list[str], texts: pa.Array) -> pa.ListArray:
    """Return the candidate ranks of the two highest-ranked word occurrences in each text."""
    words = plain_words(texts)
    candidate_forms = pa.array(candidates, words.vocabulary.type)
    vocab_ranks = pc.min_element_wise(
        *(
            pc.index_in(forms, candidate_forms)
            for forms in _expand_word_forms(words.vocabulary)
        )
    )
    text_idx, ranks = _sorted_text_value_pairs(words, vocab_ranks, distinct=False)
    is_top_two = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx) < 2
    return to_list_array(
        ranks[is_top_two].astype(np.int32),
        np.searchsorted(text_idx[is_top_two], np.arange(len(texts) + 1)),
    )
