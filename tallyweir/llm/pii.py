"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, digits, URL schemes and cues such as "IBAN".
Local parsers run only at those anchors to find span boundaries and validate the match. No shuffle is required.
"""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.frames import sanitize_utf8
from tallyweir.llm.pii_parsers import PARSERS, Span

# Base kinds are identified by format alone; the rest need a context cue or extra validation.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "embedded_card",
    "iban",
    "ipv6",
    "national_id",
    "other_phone",
    "secret",
    "spelled_email",
    "street_address",
    "url_credentials",
)
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Scanner:
    """A PII scanner that matches anchors with an Aho-Corasick automaton and dispatches to their parsers."""

    def __init__(self):
        parser_ids_by_anchor: dict[str, list[int]] = {}
        for parser_id, (_, anchors) in enumerate(PARSERS):
            for anchor in anchors:
                parser_ids_by_anchor.setdefault(anchor, []).append(parser_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parser_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all PII spans, sorted by ``KINDS`` order and then start. Spans of different kinds may overlap."""
        cursors, detected = [0] * len(PARSERS), set()
        for last_index, (length, parser_ids) in self._anchors.iter(text):
            start = last_index + 1 - length
            for parser_id in parser_ids:
                if start >= cursors[parser_id]:
                    cursors[parser_id], spans = PARSERS[parser_id][0](
                        text, start, last_index + 1, cursors[parser_id]
                    )
                    detected.update(spans)
        return sorted(
            detected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )

    def redact(self, text: str) -> str | None:
        """Replace each span with a ``[KIND]`` placeholder, merging overlaps. Return ``None`` if no PII is found."""
        pieces, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: span.start):
            if span.start >= cursor:
                pieces += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*pieces, text[cursor:]]) if pieces else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of every PII match in each row's full ``text``.

    Offsets are in code points and end-exclusive. Spans are sorted by ``KINDS`` order, then by start. Null or empty
    text has no spans. All rows are preserved, including duplicates and rows with nulls. An existing ``spans`` column
    is overwritten.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array(
            [scanner.spans(text.as_py()) for text in texts], pa.list_(SPAN_TYPE)
        )

    return docs.withColumn("spans", find_pii_spans(sanitize_utf8("text")))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in each row's ``text`` with placeholders such as ``[EMAIL]``.

    Null text and text without PII are left unchanged. All rows and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array([scanner.redact(text.as_py()) for text in texts], pa.string())

    return docs.withColumn(
        "text", F.coalesce(redact_pii(sanitize_utf8("text")), "text")
    )
