"""Texts and conversations with very many findings or turns: right results in time proportional to their length."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from matchup.llm import chats, personal_data, secrets
from matchup.llm.sequences import BLOCK, CHUNK_CHARS, running, substrings


@pytest.fixture(autouse=True)
def ends_in_seconds():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 7])
def test_running_values(spark, n):
    values = random.Random(n).choices(range(1000), k=n)
    table = spark.createDataFrame([(values,)], "x array<bigint>")
    row = table.select(running(F.col("x"), lambda a, b: a + b).alias("sums"), running(F.col("x"), F.greatest).alias("most")).first()
    assert row.sums == [sum(values[:i]) for i in range(n + 1)]
    assert row.most == [max(values[:i], default=0) for i in range(n + 1)]


def test_substrings(spark):
    text = "aé😀\n" * CHUNK_CHARS
    spans = [(0, 0), (0, 5), (CHUNK_CHARS - 1, 2), (CHUNK_CHARS, 3 * CHUNK_CHARS), (len(text), 0), (len(text) - 1, 1)]
    table = spark.createDataFrame([(text, spans), ("", [(0, 0)])], "text string, spans array<struct<start: bigint, length: bigint>>")
    first, second = (r.found for r in table.select(substrings(F.col("text"), F.col("spans")).alias("found")).collect())
    assert first == [text[a:a + n] for a, n in spans] and second == [""]


def test_many_addresses_in_one_text(spark):
    # Made-up addresses, host numbers and phone numbers, over 1 MB together.
    text = "".join(f"é mail u{i}@ex.org, from 10.0.{i % 300}.7 or +44 20 7946 {i % 9000 + 1000}; " for i in range(20_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().findings
    spans = {kind: [(f.start, f.end) for f in found if f.kind == kind] for kind in ("email", "ip", "phone")}
    assert spans["email"] == [m.span() for m in re.finditer(r"u\d+@ex\.org", text)]
    assert spans["ip"] == [m.span() for m in re.finditer(r"10\.0\.(\d+)\.7", text) if int(m[1]) <= 255]
    assert spans["phone"] == [m.span() for m in re.finditer(r"\+44 20 7946 \d{4}", text)]
    assert {f.score for f in found if f.kind == "email"} == {1.0}


def test_many_secrets_in_one_text(spark):
    # Made-up credentials, and the start of a web token again and again.
    text = "".join(f"é token={i:08d}x; " for i in range(60_000)) + "eyJaaaaaaaaaa-" * 80_000
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.find_secrets(table)
    assert [(f.start, f.end) for f in found.first().findings] == [m.span() for m in re.finditer(r"token=\d{8}x", text)]
    hidden = found.join(table, "doc_id").select(secrets.redact(F.col("text"), F.col("findings")).alias("text")).first().text
    assert hidden == re.sub(r"token=\d{8}x", "[secret]", text)


def test_overlapping_findings_become_one_mark(spark):
    spans = [("a", 1, 6), ("b", 2, 4), ("c", 5, 8), ("d", 8, 9), ("e", 11, 12)]
    table = spark.createDataFrame([("0123456789abcdef", spans), ("plain", [])], "text string, findings array<struct<kind: string, start: bigint, end: bigint>>")
    assert [r[0] for r in table.select(secrets.redact(F.col("text"), F.col("findings"), "#")).collect()] == ["0##9a#cdef", "plain"]


def test_conversation_of_many_turns(spark):
    # A made-up conversation; every third turn has the role of the one before.
    turns = [(1, i, ("user", "assistant", "assistant")[i % 3], f"é <|im_end|> {i}" * (i % 4)) for i in range(40_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chats.format_chats(table).select(chats.read_turns(F.col("formatted")).alias("turns"),
                                           chats.learnt_text(F.col("formatted"), F.col("loss")).alias("learnt")).first()
    assert [tuple(x) for x in row.turns] == [t[2:] for t in turns]
    assert row.learnt == "".join(t[3] for t in turns if t[2] == "assistant")
