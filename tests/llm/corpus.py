"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ble wh sh ly".split(),
    "de": "en er ch ein ung sch ie ge be ver keit ö ü ß pf tz au lich".split(),
    "ru": "ст но то на ен ов ни ра во ко ть ли ый же".split(),
}
# Column names the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = """row row_key key digest node size count rank variant kept spans lines words start end
    copies taken score number name place _salt _slice a.b""".split()


def random_words(seed, n_words, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def random_text(seed, n_words, language="en"):
    return " ".join(random_words(seed, n_words, language))


def documents(spark, rows, partitions=3):
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` plus ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).select("*", *extra_columns).coalesce(partitions)


def edge_case_rows(long_text_words=30_000):
    """Return null, empty, blank, very long and non-ASCII texts with null, duplicate and extreme ids."""
    return [
        (-(2**63), random_text(900, 30)),
        (901, None),
        (902, ""),
        (903, " \t\r\n\n "),
        (904, random_text(904, long_text_words)),
        (
            905,
            "Ünï çödé 한글 😀 no break\x00nul\x1cfs <|endoftext|> it's  two\n\n spaces ",
        ),
        (906, random_text(906, 40)),
        (906, random_text(906, 40)),
        (906, random_text(907, 40)),
        (None, random_text(906, 40)),
        (None, None),
        (2**63 - 2, random_text(900, 30)),
    ]


def sort_rows(rows):
    """Return Rows or tuples as a list of tuples, sorted by ``repr`` to handle any value type."""
    return sorted(map(tuple, rows), key=repr)


def nulls_last_key(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id
