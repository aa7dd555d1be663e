"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

All of it is Spark expressions. Spark can list a pattern's matches but not
their places, so a text is also split at the same pattern: what lies between
the matches gives each one's position. Only texts with a match are split.

The patterns use possessive repeats and start where a run of their first
characters starts (or where the last match ended), so that they take time in
proportion to the text, however long a run of letters or digits is. Places
are summed in blocks, so that many matches in one text do too.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.llm.sequences import let, running
from matchup.session import join_path

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SPAN = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check of a string of up to 19 digits: every second digit from the right is doubled."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if k % 2 else padded, k, 1).cast("int") for k in range(1, 21)), F.lit(0))
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """An international account number's check: its first four characters moved to the end, letters as 10 to 35."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, x: F.when(
        x.rlike("[0-9]"), (rest * 10 + x.try_cast("int")) % 97).when(x == "", rest).otherwise((rest * 100 + F.ascii(x) - 55) % 97))
    return value == 1


#: Characters of an account number by country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT|ST", 26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC"}


def _printed_accounts() -> str:
    """Account numbers in groups of four. The country's length tells where one ends and the next word starts."""
    def groups(n: int) -> str:
        return rf"(?:\x20[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [rf"(?:{countries})[0-9]{{2}}{groups(n)}" for n, countries in _ACCOUNT_LENGTHS.items()]
    return "|".join([*known, r"[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?"])


class Kind(NamedTuple):
    """What one kind of personal data looks like, how a match is confirmed, and words that go with it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


#: In the order in which spans with one start are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write|address"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"), 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(12, 19) & passes_luhn(_digits(m)), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:[A-Z0-9]{{15,34}}|{_printed_accounts()})(?![A-Za-z0-9])",
         lambda m: passes_mod_97(F.regexp_replace(m, " ", "")), 0.8, "iban|bank|account"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1


def find_kind(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: (kind, start, end, score), characters from 0, end exclusive."""
    none = F.array().cast(_SPAN)

    def place(pairs: Column) -> Column:
        """Spans of the confirmed matches; each of ``pairs`` is a match and the text between it and the one before."""
        ends = running(F.transform(pairs, lambda x: (F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).cast("long")), Column.__add__)
        tails = F.transform(pairs, lambda x: F.substring(F.concat(x["gap"], x["match"]), -CONTEXT_CHARS, CONTEXT_CHARS))

        def span(x: Column, i: Column, ends: Column, tails: Column) -> Column:
            # A match has two characters or more, so these hold all of the context.
            earlier = F.slice(tails, F.greatest(i - CONTEXT_CHARS // 2, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT_CHARS // 2)))
            near = F.substring(F.concat(F.array_join(earlier, ""), x["gap"]), -CONTEXT_CHARS, CONTEXT_CHARS)
            score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
            return F.struct(F.lit(kind.name).alias("kind"), (ends[i] + F.length(x["gap"])).alias("start"), ends[i + 1].alias("end"), score.alias("score"))

        return let(ends, lambda ends: let(tails, lambda tails: F.filter(F.transform(pairs, lambda x, i: F.when(
            x["match"].isNotNull() & kind.confirm(x["match"]), span(x, i, ends, tails))), lambda x: x.isNotNull())))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda matches: F.when(
        F.exists(matches, kind.confirm),
        let(F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match")), place)).otherwise(none))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, findings), one row for each row of ``docs``; a null text counts as empty.

    Findings (kind, start, end, score) come by start, then in the order of
    ``KINDS``. Spans of different kinds may overlap. The score tells how sure
    a finding is; none is dropped for a low one.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i)))
    every = F.concat(*(find_kind(F.col("text"), kind) for kind in KINDS))
    sortable = F.transform(every, lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("order"), x.alias("span")))
    return found.select("doc_id", F.transform(F.sort_array(sortable), lambda x: x["span"]).alias("findings"))


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of all findings, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each basic kind it has, a digest of it, and all spans found."""
    found = find_personal_data(spark.read.parquet(join_path(data_dir, "documents.parquet")))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    count = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(span_list(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))
