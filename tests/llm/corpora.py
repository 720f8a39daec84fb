"""Small synthetic corpora for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = [
    "row",
    "spans",
    "variant",
    "class_id",
    "digest",
    "copy",
    "size",
    "label",
    "row_key",
]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri"],
    "bb": ["sch", "ung", "ver", "ich", "ött", "eit"],
    "cc": ["да", "ко", "ми", "ру", "ше", "ны"],
}


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.getrandbits(32)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids from 0 and up to three partitions."""
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    typical_text = generate_text(rng, 120)
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n", "aa", "web"),
        (4, typical_text, "aa", "web"),
        (4, typical_text, "aa", "web"),
        (5, generate_text(rng, 90, "bb"), "bb", "news"),
        (5, generate_text(rng, 70, "bb"), "bb", "news"),
        (None, generate_text(rng, 100, "cc"), "cc", "web"),
        (6, "a" * 100_000, "aa", None),
        (-(2**63), generate_text(rng, 40_000), "aa", "books"),
        (2**63 - 1, "12 + 34 … 🙂\x00 ▁", None, "web"),
    ]


def make_edge_case_documents(spark):
    df = spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(3)
    return df.selectExpr("*", *(f"'own' AS {name}" for name in COLLIDING_COLUMNS))
