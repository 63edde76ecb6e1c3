"""Tests for toxicity scoring. The abusive sentences and invented insults are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.abuse_scan import plain_words
from lapledger.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, max_edit_distance
from lapledger.llm.toxicity import SEED_TERMS, ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

INSULTS = [
    "grumblax",
    "snorkwit",
    "blatherskite",
    *(f"quarg{suffix}" for suffix in "ol ix um ette osh".split()),
]


def edit_distance(source: str, target: str) -> int:
    prev_row, row = [], list(range(len(target) + 1))
    for i, source_char in enumerate(source):
        prev_prev_row = prev_row
        prev_row = row
        row = [i + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if i and j and (source_char, target_char) == (target[j - 1], source[i - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def adjacent_transpositions(word: str) -> list[str]:
    return [
        word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)
    ]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = {
        n: (
            make_toxic_text(n, INSULTS)
            if n % 6 == 0
            else prose(n) + " Grumbla." * (n % 5 == 0)
        )
        for n in range(600)
    }
    texts |= dict.fromkeys(range(600, 690, 6), texts[0])
    labels = [
        *((n, int(n % 6 == 0)) for n in texts),
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts.items()))
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("abéx", max_size=12)),
)
def test_lexicon_matches_nearest_term_within_max_edit_distance(terms, extra_words):
    words = [
        *extra_words,
        *(
            variant
            for term in terms
            for variant in (term, term[1:], f"x{term[:-1]}", f"{term}ab")
        ),
    ]
    words += [
        word
        for term in terms[:2]
        for transposed in adjacent_transpositions(term)
        for word in (transposed, transposed[1:], *adjacent_transpositions(transposed))
    ]
    for word, term_id, edits in zip(
        words, *FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    ):
        candidates = [
            (distance, i)
            for i, term in enumerate(terms)
            if (distance := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        assert (edits, term_id) == min(candidates, default=(0, NO_TERM))


def test_stem_matches_any_suffix_but_requires_exact_prefix():
    term_ids, _ = FuzzyLexicon(["quarg*", "quarrelsome"]).match(
        pa.array(["quargs", "quargling", "quarg", "quergs"])
    )
    assert term_ids.tolist() == [0, 0, NO_TERM, NO_TERM]


@pytest.mark.parametrize(
    "word",
    ["idoit", "IDIOOOOOT!!!", "id*ot", "**idiot**", "i\u200bdi\u00adot", "1d10000t"],
)
def test_detects_obfuscated_terms(word):
    assert ToxicityModel().scanner.evidence(pa.array([f"What an {word}"])).field(
        "n_terms"
    ).to_pylist() == [1]


def test_collapses_repeated_characters_only_within_words():
    words = plain_words(pa.array(["baa aaaah \u200b ééé", ""]))
    assert words.spread(words.vocabulary).tolist() == ["baa", "aah", "ééé"]


def test_context_separates_abuse_from_quotation(spark):
    abusive = [
        "You idiot!",
        "you stup1d m0ron",
        "You are an idiiot,a morron.",
        f'"Fine." You idiot. "{prose(1)}"',
    ]
    harmless = [
        'Kim wrote "you stupid idiot".',
        "Le mot «idiot» est ancien.",
        "The word moron is old.",
        "An idea.",
    ]
    assert (
        min(score_texts(spark, ToxicityModel(), abusive))
        > 0.5
        > max(score_texts(spark, ToxicityModel(), harmless))
    )


def test_context_does_not_cross_document_boundaries(spark):
    docs = (
        documents(spark, enumerate(['you said "', "idiot", '" you']), partitions=1)
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert [
        (row.abuse, row.n_quoted) for row in ToxicityModel().score(docs).collect()
    ] == [(0, 0), (1, 0), (0, 0)]


def test_learned_terms_detect_held_out_and_misspelled_abuse(spark, labelled):
    model = ToxicityModel.fit(*labelled)
    assert {"grumblax", "snorkwit", "blatherskite", "quarg*"} <= {*model.scanner.terms}
    assert len(model.scanner.terms) <= len(SEED_TERMS) + 6
    assert "grumbla" in model.scanner.ordinary
    unseen_variants = ["grumblex", "snorkkwit", "bletherskyte", "sn0rkw1t", "quargling"]
    toxic = [
        make_toxic_text(seed, insults)
        for seed in range(1000, 1050)
        for insults in (INSULTS, unseen_variants)
    ]
    toxic.append(f"{prose(1, 100_000)} Snorkwit, grumblax, quargol.")
    clean = [prose(seed) + " Grumbla, grumbla." for seed in range(2000, 2100)]
    assert (
        min(score_texts(spark, model, toxic))
        > 0.5
        > max(score_texts(spark, model, [*clean, *EDGE_CASE_TEXTS]))
    )


def test_does_not_learn_stem_from_single_insult(spark):
    texts = [
        f"{prose(n, 30)} {('Snorkwit.', 'Snorkwit.', 'Grumblax.', *[''] * 7)[n % 10]}"
        for n in range(400)
    ]
    texts[2:6] = [
        f"{text} Snorkel{suffix}." for text, suffix in zip(texts[2:6], "abcd")
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 < 3)) for n in range(400)], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels_df, seed_terms=()
    )
    assert model.scanner.terms == ("snorkwit", "grumblax")


def test_fit_respects_max_examples(labelled):
    assert ToxicityModel.fit(*labelled, max_examples=2).scanner.terms == SEED_TERMS


def test_empty_labels_or_documents_fall_back_to_default_model(spark, labelled):
    docs, labels_df = labelled
    assert (
        ToxicityModel.fit(docs, labels_df.limit(0))
        == ToxicityModel.fit(docs.limit(0), labels_df)
        == ToxicityModel()
    )
    assert ToxicityModel().score(docs.limit(0)).collect() == []
    assert (
        ToxicityModel()
        .score(documents(spark, [(None, None), (1, ""), (1, "")]))
        .count()
        == 3
    )
