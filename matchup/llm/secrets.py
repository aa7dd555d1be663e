"""Secrets in documents, found through a ledger of the texts already scanned.

A text is known by its SHA-256, so versions and copies of it under many paths
are one blob. The ledger holds, for each blob, which rules have scanned it
and what they found. A run scans only the pairs of blob and rule that the
ledger lacks, then joins the findings back to every document with that text.
A rule whose pattern changes gets a new version and thereby new pairs.

Patterns start only where a run of their characters starts, or take all of
it, so that a scan takes time in proportion to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.llm.sequences import let, running, substrings
from matchup.session import join_path, materialize


class Rule(NamedTuple):
    """A pattern whose matches are secrets if its group ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which spans with one start are listed.
RULES = (
    Rule("assign", 1, r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?", 0, 1),
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]+", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")

_FINDINGS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()),
                                      T.StructField("end", T.LongType()), T.StructField("rule", T.StringType())]))
LEDGER = T.StructType([T.StructField("blob", T.StringType()), T.StructField("scanned", T.ArrayType(T.StringType())),
                       T.StructField("findings", _FINDINGS)])


def _scan(rules: tuple[Rule, ...]):
    # Runs of hexadecimal digits are long matches of a common class; asking for the length is faster.
    compiled = {r.name: (r, re.compile(f"[0-9a-f]{{{r.least},}}" if r.pattern == "[0-9a-f]+" else r.pattern)) for r in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, todo in zip(batch.column("text"), batch.column("todo").to_pylist(), strict=True):
                text = text.as_py()
                found.append([{"start": m.start(), "kind": rule.kind, "end": m.end(), "rule": name}
                              for name in todo for rule, pattern in [compiled[name]]
                              for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("todo"), pa.array(found, type=pa.list_(pa.struct([
                    ("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("rule", pa.string())])))],
                names=LEDGER.names)
    return run


def scan_unseen(blobs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for ``blobs`` (blob, text), which may repeat a blob; texts are not null."""
    every = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        blobs = blobs.withColumn("todo", every)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        blobs = (blobs.join(seen, "blob", "left").where(F.col("seen").isNull() | (F.size(F.array_except(every, "seen")) > 0))
                 .withColumn("todo", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))).drop("seen"))
    return blobs.dropDuplicates(["blob"]).select("blob", "text", "todo").mapInArrow(_scan(rules), LEDGER)


def find_secrets(docs: DataFrame, ledger_dir: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, blob, findings), one row for each row of ``docs``; a null text counts as empty.

    Findings come in the order of their start, then of the rules. With
    ``ledger_dir``, blobs scanned by earlier runs are taken from the ledger
    there and this run's are appended; without, the run starts from nothing.
    """
    spark = docs.sparkSession
    named = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .withColumn("blob", F.sha2("text", 256)))
    if ledger_dir is None:
        ledger = materialize(scan_unseen(named.select("blob", "text"), None, rules), "ledger")
    else:
        # An append of no rows makes the ledger on its first run.
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)
        earlier = spark.read.schema(LEDGER).parquet(ledger_dir)
        materialize(scan_unseen(named.select("blob", "text"), earlier, rules), "ledger").write.mode("append").parquet(ledger_dir)
        ledger = spark.read.schema(LEDGER).parquet(ledger_dir)
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    found = (ledger.select("blob", F.explode("findings").alias("x")).where(F.col("x.rule").isin([r.name for r in rules]))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("x.start").alias("start"), order[F.col("x.kind")].alias("order"), F.col("x.kind").alias("kind"),
                 F.col("x.end").alias("end")))).alias("findings")))
    plain = F.transform(F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return named.drop("text").join(found, "blob", "left").select("doc_id", "blob", plain.alias("findings"))


def redact(text, findings, mark: str = "[secret]"):
    """The column ``text`` with ``mark`` in place of every finding; overlapping ones become one mark."""
    def hide(findings, done):
        """``done`` tells for each finding, and for the end, up to where the text is already written."""
        between = F.transform(done, lambda at, i: F.struct(at.alias("start"), F.greatest(
            F.coalesce(F.get(findings, i)["start"], F.length(text)) - at, F.lit(0).cast("long")).alias("length")))
        return F.array_join(F.transform(substrings(text, between), lambda x, i: F.concat(
            x, F.when(F.get(findings, i)["start"] >= done[i], F.lit(mark)).otherwise(""))), "")
    return let(findings, lambda found: let(running(F.transform(found, lambda x: x["end"]), F.greatest), lambda done: hide(found, done)))


def span_list(findings):
    """``kind:start:end`` of all findings, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind, a digest of those, and all spans found."""
    found = find_secrets(spark.read.parquet(join_path(data_dir, "documents.parquet")))
    def of(*kinds):
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    count = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(span_list(of(*BASE_KINDS)), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"))
