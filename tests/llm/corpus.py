"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi na no ra su".split(),
    "or": "or und sch berg lich ge ver ein ung st".split(),
    "él": "él eau que ou ment pé ré oi ai ç".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row fields document digest others copies col keys key keep position n_lines n_dropped count size serial rank "
    "place length start end offset fingerprint component score rejected kept label matches block weight host tokens"
).split()


def prose(seed, num_words=60, lang="ka"):
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def doc(doc_id, text, lang="ka", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


EDGE_CASE_DOCS = [
    doc(9001, None),
    doc(9002, ""),
    doc(9003, " \t\r\n\v\f"),
    doc(9004, "one"),
    doc(9005, "ÉTÉ Two\u00a0words\x1c\x00 😀 <|endoftext|>", lang=None, source=None),
    doc(None, prose("no id")),
    doc(None, None, lang=None, source=None),
    doc(9006, prose("repeated row")),
    doc(9006, prose("repeated row")),
    doc(9007, prose("one id")),
    doc(9007, prose("two texts")),
    doc(-9008, "\n".join(prose(line, 20) for line in range(10_000))),
]


def documents(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def add_conflicting_columns(df):
    """Add map-typed columns whose names collide with the operators' internal columns or contain a dot."""
    extra_columns = {
        name: create_map(lit(name), lit(1))
        for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    return df.withColumns(extra_columns)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, using a null-safe sort order."""
    return ordered(tuple(row) for row in df.select(*columns).collect())


def ordered(rows):
    return sorted(rows, key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
