"""Collocations against SQL, also where automata are cut and united often."""

import random

import duckdb
import pytest

from lakefeeds.llm import collocations
from lakefeeds.llm.collocations_sql import COLLOCATIONS_SQL


@pytest.mark.parametrize("ranges", [1, 5])
def test_collocations_equal_sql(spark, monkeypatch, ranges):
    rng = random.Random(4)
    words = ["New", "york", "city", "of", "the", "a\u00a0b", "Ünder", "x", "GNU", "license", "日本"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b", "; \r\n"]
    rows = [(i, rng.choice(["en", "de", None]), "".join(
        w + rng.choice(gaps) for w in rng.choices(words, k=rng.randrange(1, 60)))) for i in range(400)]
    rows += [(900, "en", None), (901, None, ""), (902, "fr", " \n "), (903, "en", "new york city " * 3000)]
    monkeypatch.setattr(collocations, "SHARD", 2000)
    monkeypatch.setattr(collocations, "WAITING", 50)
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    documents = table.toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    found = collocations.collocations(table.selectExpr("*", "1 AS f", "2 AS size"), ranges=ranges)
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(COLLOCATIONS_SQL).fetchall())


def test_no_documents_give_no_collocations(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.collocations(table).count() == 0
