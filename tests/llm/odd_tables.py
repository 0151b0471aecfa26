"""Edge-case input tables. The texts, credential and invalid UTF-8 are synthetic test data."""

from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.llm.samples import make_random_text

ITEM = make_random_text(10, 30)
SECRET = "token=made_up_for_the_test"
LONG = 8
# Expected text for each document after deduplication and decoding.
TEXTS = {
    1: make_random_text(1, 50),
    2: make_random_text(1, 50),
    3: None,
    4: "",
    5: " \n\t",
    6: f"z {make_random_text(6, 50)}",
    7: f"{make_random_text(7, 50)} {SECRET}",
    LONG: f"{make_random_text(8, 100_000)} {'x' * 50_000} {make_random_text(1, 50)} {ITEM} {SECRET}",
    9: "broken �",
}
CLASHING_COLUMNS = (
    "start",
    "end",
    "count",
    "row",
    "kept",
    "n_words",
    "anchor",
    "fingerprint",
    "component_id",
    "item",
    "coverage",
    "tail",
    "length",
    "ids",
    "quality",
    "junk",
    "score",
    "_key",
    "dotted.name",
)


def write_edge_case_tables(
    spark: SparkSession, folder: Path, empty: bool = False
) -> str:
    rows = [
        (doc_id, text and text.encode().replace("�".encode(), b"\xff"), "xx")
        for doc_id, text in TEXTS.items()
        if text
    ]
    rows += [
        (3, None, None),
        (4, b"", "xx"),
        rows[0],
        (6, b"a lesser version", None),
        (6, None, "yy"),
    ]
    rows += [(None, TEXTS[7].encode(), "zz"), (None, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text binary, lang string"
    ).selectExpr(
        "doc_id",
        "string(text)",
        "lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    tables = {
        "documents": docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))),
        "labels": spark.createDataFrame(
            [(1, 1), (1, 1), (2, None), (None, 0), (99, 0)], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, ITEM), (1, ITEM), (2, None), (None, "")], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        (df.limit(0) if empty else df).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)
