"""Scan versioned texts for secrets, each distinct text and rule version once.

Every version of every file is addressed by the SHA-256 of its text.  A ledger
keeps, per distinct text (blob), the rule versions that have scanned it and what
they found, so a later run scans only new blobs and new rule versions.  Findings
are joined back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefleet.llm.common import returning_memory


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of ``group`` that makes a match a finding.

    ``hints`` are lower-case strings of which a text with a match holds at least
    one in lower case; they only save time.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=12, hints=("password", "passwd", "secret", "token", "api_key", "apikey")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", min_length=18, hints=("akia",)),
    # A run of 16 or more is the whole run: shorter runs can't hold a match.
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
# From the first line of a key to its last.  Where that is missing, as in a text cut short, the
# key ends with its base64: long runs, and shorter ones that end a line.  Line ends may be escaped.
KEY_BLOCK = Rule("private_key", 2, r"""(?x)
    -----BEGIN\ [A-Z ]{0,40}PRIVATE\ KEY-----
    (?: (?:(?!-----BEGIN\ )[\s\S])*?-----END\ [A-Z ]{0,40}PRIVATE\ KEY-----
      | (?: (?:[\s"',>#*|]|\\[nrt])*+
            (?: (?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+
              | [A-Za-z0-9+/]{40,}+={0,2}
              | [A-Za-z0-9+/]++={0,2}(?=["',]*[\x20\t]*(?:[\r\n]|\\[nr]|\Z)) ) )*+ )""", hints=("private key-----",))
RULES = (*BASE_RULES, KEY_BLOCK)

SPANS = "array<struct<start:int,kind_rank:int,end:int,kind:string,rule:string>>"
LEDGER = f"digest binary, rules array<string>, spans {SPANS}"


def find_spans(text: str, rules: Sequence[tuple[int, Rule, re.Pattern]]) -> list[dict]:
    """Leftmost non-overlapping matches of each rule, in code points, by start and rule order."""
    lower, found = None, []
    for rank, rule, pattern in rules:
        if rule.hints:
            lower = text.lower() if lower is None else lower
            if not any(hint in lower for hint in rule.hints):
                continue
        for m in pattern.finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                found.append({"start": m.start(), "kind_rank": rank, "end": m.end(), "kind": rule.kind, "rule": rule.name})
    return sorted(found, key=lambda s: (s["start"], s["kind_rank"]))


def _scanner(rules: Sequence[Rule]):
    """Scan (digest, text, known) rows with the rules not yet in ``known``."""
    span = pa.struct([("start", pa.int32()), ("kind_rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("rule", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(i, r, re.compile(r.pattern)) for i, r in enumerate(rules)]
        for batch in batches:
            names, spans = [], []
            for text, known in zip(batch.column(1), batch.column(2)):
                done = set(known.as_py() or ())
                todo = [x for x in compiled if x[1].name not in done]
                names.append([r.name for _, r, _ in todo])
                spans.append(find_spans(text.as_py() or "", todo))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.list_(pa.string())), pa.array(spans, pa.list_(span))],
                names=["digest", "rules", "spans"])

    return scan


def text_digest(text: str) -> Column:
    """SHA-256 of the UTF-8 text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_new_blobs(versions: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                   ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for blobs and rule versions that ``ledger`` doesn't hold yet.

    Columns (digest, rules, spans); append them to the ledger table.  Copies of a
    text are dropped before the shuffle where one task sees them, and in it.
    """
    blobs = versions.select(text_digest(text).alias("digest"), F.col(text).alias("text")).dropDuplicates(["digest"])
    if ledger is None:
        pending = blobs.withColumn("known", F.lit(None).cast("array<string>"))
    else:
        known = ledger.groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        wanted = F.array(*[F.lit(r.name) for r in rules])
        pending = blobs.join(known, "digest", "left").where(
            F.size(F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))) > 0)
    return pending.select("digest", "text", "known").mapInArrow(returning_memory(_scanner(rules)), LEDGER)


def join_findings(versions: DataFrame, ledger: DataFrame, keep: Sequence[str], text: str = "text",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``versions``, its columns ``keep`` in a struct ``doc``, with ``spans``.

    ``spans`` lists what the current ``rules`` found in the row's text, by start and
    then rule order; offsets are code points, ends exclusive.  Findings of other rules and
    of earlier versions of a rule are left out.  Null and empty texts have none; repeated
    rows each get theirs; a text is scanned as a whole, however long.
    """
    current = [r.name for r in rules]
    found = (
        ledger.where(F.size("spans") > 0).select("digest", F.explode("spans").alias("s")).where(F.col("s.rule").isin(current))
        .groupBy("digest").agg(F.array_sort(F.collect_set("s")).alias("spans"))
    )
    rows = versions.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), text_digest(text).alias("digest"))
    return rows.join(found, "digest", "left").select(
        "doc", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of every span; spans that overlap are replaced together by one.

    ``spans`` come in order of their start.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def cut(state, s):
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        done = F.when(s["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], kept, F.lit(mark)))
        return F.struct(done.alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.lit(2**31 - 1))))
