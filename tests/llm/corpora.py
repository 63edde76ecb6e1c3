"""Small test corpora. All words, spam and insults are synthetic and exist only for testing."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ßa ño".split()
_FUNCTION_WORDS = "the of and to in is that with".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row copy shuffle_key size rate weight digest bucket content kept keep_id features trusted score toxic found
    representative class_id block tile shard ids words lines votes quality host paths path others count
""".split() + ["odd name.with a dot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "two  spaces,\ttabs\x0b and a trailing one ",
    "it's they'll I'M 'd <|endoftext|> 12345 3.14",
    "naïve ÉCOLE İstanbul \u00a0no-break \u2003 em \u3000wide \x85next \x1c\x00 end",
    "日本語のテキスト 🎉🎉 👩\u200d🔬 \U0010ffff",
    "a" * 3000,
    "ab " * 2000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences and paragraphs of synthetic words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word

    while words > 0:
        length = min(words, rng.randint(5, 16))
        sentences += [
            " ".join(generate_word() for _ in range(length)).capitalize() + ".",
            rng.choice("   \n"),
        ]
        words -= length
    return "".join(sentences[:-1])


def junk(seed: int, words: int = 120) -> str:
    """Generate one of four kinds of spam, selected by the seed."""
    tokens = prose(seed, words).replace(".", "").split()
    variants = (
        " ".join(
            token + random.Random(i).choice("#*$%&") * 3
            for i, token in enumerate(tokens)
        ),
        " ".join(f"{token.upper()}!!" for token in tokens),
        " | ".join(tokens),
        " ".join(tokens[i // 20] for i in range(words)),
    )
    return variants[seed % 4]


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})
