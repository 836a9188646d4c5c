"""Secrets in texts, and the parts of credentials that only count together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.llm.columns import free_name

#: Findings that stand alone, in the order that breaks ties, and the text they match.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Fewest characters of an assigned value.
VALUE = 6
#: Weak findings: account names beside a label, long mixed keys, and addresses of services.
ACCOUNT = r"""(?i:(?:access_?key_?id|client_?id|account|user_?name|login))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}"""
KEY = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
ENDPOINT = r"""\b(?:https?|ftps?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+"""

KINDS = ["assign", "access", "hex", "account", "key", "endpoint"]
BASE = 3
#: What a finding contributes to a credential.
IDENTIFIERS, SECRETS, ENDPOINTS = ("access", "account"), ("assign", "hex", "key"), ("endpoint",)
#: Characters between parts that still belong together.
SCOPE = 300

SPAN = "struct<start:int,kind:int,end:int>"


def _matches(text: Column, kind: int, pattern: str, value_group: int = 0, shortest: int = 0) -> Column:
    """Spans of a pattern's matches, left to right, less those whose value is too short.

    The text is cut at the matches; the lengths of the parts give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern).alias("before"), whole.alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = (found.at + F.char_length(part.before)).cast("int")
        end = (start + F.coalesce(F.char_length(part.match), F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        counts = part.match.isNotNull() & (F.char_length(part.value) >= shortest)
        return F.struct(end.alias("at"), F.when(counts, F.concat(found.spans, F.array(span)))
                        .otherwise(found.spans).alias("spans"))
    none = F.array().cast(f"array<{SPAN}>")
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add).spans
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def _is(part: Column, kinds: tuple[str, ...]) -> Column:
    return part.kind.isin([KINDS.index(k) for k in kinds])


def _linked(spans: Column) -> Column:
    """Strong findings, and weak ones with their complement within SCOPE.

    An interval join of the parts with each other: one pass over the sorted
    parts carries how far each role reached last, a second pass, from the end,
    where it begins next. An account needs a secret nearby, a key needs an
    identifier or an endpoint, and an endpoint needs both of the others.
    """
    roles = {"identifier": IDENTIFIERS, "secret": SECRETS, "endpoint": ENDPOINTS}
    nowhere = 1 << 30

    def walk(parts: Column, forwards: bool) -> Column:
        far = -nowhere if forwards else nowhere

        def step(seen: Column, part: Column) -> Column:
            gap = {r: (part.start - seen[r]) if forwards else (seen[r] - part.end) for r in roles}
            reach = {r: F.when(_is(part, kinds), F.greatest(seen[r], part.end) if forwards
                               else F.least(seen[r], part.start)).otherwise(seen[r]) for r, kinds in roles.items()}
            near = F.struct(*((gap[r] <= SCOPE).alias(r) for r in roles))
            return F.struct(*(c.alias(r) for r, c in reach.items()), F.concat(seen.near, F.array(near)).alias("near"))
        none = F.array().cast("array<struct<identifier:boolean,secret:boolean,endpoint:boolean>>")
        return F.aggregate(parts, F.struct(*(F.lit(far).alias(r) for r in roles), none.alias("near")), step).near

    both = F.arrays_zip(spans.alias("part"), walk(spans, True).alias("before"),
                        F.reverse(walk(F.reverse(spans), False)).alias("after"))

    def counts(x: Column) -> Column:
        near = {r: x.before[r] | x.after[r] for r in roles}
        return ((x.part.kind < BASE) | _is(x.part, ("account",)) & near["secret"]
                | _is(x.part, ("key",)) & (near["identifier"] | near["endpoint"])
                | _is(x.part, ENDPOINTS) & near["identifier"] & near["secret"])
    return F.transform(F.filter(both, counts), lambda x: x.part)


def find_credentials(documents: DataFrame, text_col: str = "text", into: str = "credentials") -> DataFrame:
    """Add an array column ``into`` of the secrets in each whole text: start, kind (a place in KINDS), end.

    Places count characters from 0, the end is behind the last one, and spans
    are sorted by start, then kind. Assigned values, access identifiers and long
    hexadecimal strings always count. Account names, mixed keys and service
    addresses are common in clean text and count only where complementary parts
    of a credential stand near them. NULL and empty texts have none. All work
    is on the row, so neither a hot source nor repeated rows gather anywhere.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = [_matches(text, 0, ASSIGN, 2, VALUE),
             *(_matches(text, k, p) for k, p in enumerate((ACCESS, HEX, ACCOUNT, KEY, ENDPOINT), 1))]
    parts = documents.withColumn(into, F.array_sort(F.concat(*found)))
    weak = F.exists(into, lambda s: s.kind >= BASE)
    return parts.withColumn(into, F.when(weak, _linked(F.col(into))).otherwise(F.col(into)))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def redact_credentials(documents: DataFrame, text_col: str = "text", mark: str = "[credential]") -> DataFrame:
    """The documents with every found span, or stretch of overlapping ones, replaced by ``mark``.

    Texts without findings keep every character, NULL and empty ones included. ``n_chars`` follows the text
    where the column exists; other columns stay as they are.
    """
    text = F.col(text_col)

    def cut(done: Column, span: Column) -> Column:
        apart = span.start >= done.at
        before = F.substring(text, done.at + 1, span.start - done.at)
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(
            apart, F.concat(done.parts, F.array(before))).otherwise(done.parts).alias("parts"))
    spans = free_name(documents, "spans")
    found = find_credentials(documents, text_col, spans)
    cleaned = free_name(found, "cleaned")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, cut)
    rest = F.array(F.substring(text, done.at + 1, F.char_length(text)))
    clean = found.withColumn(cleaned, F.when(F.size(spans) > 0, F.array_join(F.concat(done.parts, rest), mark)))
    changed = {text_col: F.coalesce(cleaned, text)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col(cleaned).isNull(), F.col("n_chars")).otherwise(
            F.char_length(cleaned).cast(documents.schema["n_chars"].dataType))
    return clean.withColumns(changed).select(documents.columns)
