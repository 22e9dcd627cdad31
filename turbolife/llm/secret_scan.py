"""Secret scan: known credential shapes, and strings that are too random to be words.

Three patterns find assignments (``password=...``), access keys and long
hexadecimal strings.  Any other long string of key characters is measured with a
sliding window: the Shannon entropy of its characters, kept up to date by adding the
character that enters and removing the one that leaves.  Each character class
has a threshold of its own, and strings of an allow-list (words, slugs, dates,
numbers) are passed over.  Everything is DataFrame expressions.

Null and empty texts hold no secret.  Positions count code points from 0, ends are
exclusive.  Every row is scanned on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind: (pattern whose second group is the value, least length of the value).
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]{24,})", 24),
}
WINDOW = 20
# Windows that are measured together.
STRETCH = 128
# Strings that the entropy window is run over.
CANDIDATE = rf"()([A-Za-z0-9+/_=-]{{{WINDOW},}})"
# Those that are never secrets: numbers and dates, words and slugs without digits, one word with a number.
# Words have no long run of consonants (sounds written with several letters count once), and
# at most two short parts in a row where capitals join them, as in getItemByIdFromList.
ALLOWED = (r"^(?:[0-9/_=+-]+$|(?=[A-Za-z/_=+-]+$|[A-Za-z]+[/_=-]*[0-9]{1,4}$)"
           r"(?!.*(?:(?>sch|[cpst]h|ck|pf|st|t[sz]|[b-df-hj-np-tv-xz]){5}|[B-DF-HJ-NP-TV-XZ]{6}))"
           r"(?:[/_=+-]++|[A-Z]?[a-z]{3,}+(?:(?:[A-Z][a-z]{0,2}){1,2}(?=[A-Z][a-z]{3}))?"
           r"|[A-Z]++(?![a-z])|[A-Z]+(?=[A-Z][a-z]{3})|(?<![A-Za-z])[A-Za-z][a-z]?(?![a-z]))++[0-9]*$)")
# Bits per character from which a window counts as random, for each character class.
HEX_BITS, LETTER_BITS, MIXED_BITS = 3.0, 3.5, 3.7
KINDS = (*PATTERNS, "entropy")

# The first marks where matches begin and end; texts that hold it get the second in its place.
_MARK, _OTHER = "\ue000", "\ue001"
_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the pattern's matches (leftmost, not overlapping) whose value passes ``keep``."""
    # Marks around both groups cut the text into: before, lead, value, before, lead, value, ..., rest.
    pieces = F.split(F.regexp_replace(text, pattern, f"{_MARK}$1{_MARK}$2{_MARK}"), _MARK, -1)

    def step(a: Column, piece: Column) -> Column:
        end = a["at"] + F.length(piece)
        lead = F.length(F.element_at(a["last"], 1))
        hit = (a["i"] % 3 == 2) & keep(piece)
        span = F.array(F.struct((a["at"] - lead).alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), (a["i"] + 1).alias("i"), F.array(piece).alias("last"),
                        F.when(hit, F.concat(a["found"], span)).otherwise(a["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("i"), F.array(F.lit("")).alias("last"),
                     F.array().cast(_SPANS).alias("found"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda a: a["found"])) \
        .otherwise(F.array().cast(_SPANS))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    # Long strings are cut where windows begin, so the time grows in proportion to their length.
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{STRETCH + window - 1}}})).{{1,{STRETCH}}}"), F.lit(1))
    return F.coalesce(F.array_max(F.transform(pieces, lambda piece: _piece_entropy(piece, window))), F.lit(0.0))


def _piece_entropy(piece: Column, window: int) -> Column:
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(a: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        more, less = F.element_at(a["counts"], enters + 1), F.element_at(a["counts"], F.greatest(leaves, F.lit(0)) + 1)
        change = F.when(leaves == enters, 0.0).otherwise(
            weight(more + 1) - weight(more) + F.when(leaves >= 0, weight(less - 1) - weight(less)).otherwise(0.0))
        total = a["total"] + change
        counts = F.transform(a["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct(counts.alias("counts"), total.alias("total"), (a["i"] + 1).alias("i"),
                        F.when(a["i"] >= window, F.greatest(a["best"], bits)).otherwise(a["best"]).alias("best"))

    codes = F.transform(F.split(piece, ""), lambda c: F.ascii(c) % 128)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.size(codes))
    moves = F.arrays_zip(codes.alias("enters"), leaving.alias("leaves"))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(1).alias("i"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(moves.cast("array<struct<enters:int,leaves:int>>"), start, step, lambda a: a["best"])


def _is_random(value: Column) -> Column:
    """Long enough, not on the allow-list, and above the threshold of its character class."""
    bits = F.when(value.rlike("^([0-9a-f-]+|[0-9A-F-]+)$"), HEX_BITS) \
        .when(~value.rlike("[0-9]"), LETTER_BITS).otherwise(MIXED_BITS)
    return F.when((F.length(value) >= WINDOW) & ~value.rlike(ALLOWED), window_entropy(value) >= bits).otherwise(False)


def secret_spans(text: Column) -> tuple[Column, Column]:
    """(spans of the three patterns, spans found by entropy alone), each sorted by start and kind."""
    safe = F.translate(F.coalesce(text, F.lit("")), _MARK, _OTHER)
    known = F.array_sort(F.concat(*[_spans(safe, pattern, kind, lambda v, n=least: F.length(v) >= n)
                                    for kind, (pattern, least) in enumerate(PATTERNS.values())]))
    return known, _spans(safe, CANDIDATE, len(PATTERNS), _is_random)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``known`` and ``random``: arrays of (start, kind, end), with ``kind`` an index into ``KINDS``.

    ``random`` leaves out strings that lie whole inside a known secret.  Other columns pass through.
    """
    known, random = secret_spans(F.col("text"))
    apart = F.filter("random", lambda r: ~F.exists("known", lambda s: (s["start"] <= r["start"]) & (r["end"] <= s["end"])))
    names = [F.col(f"`{c}`") for c in docs.columns if c not in ("known", "random")]
    return docs.select(*names, known.alias("known"), random.alias("random")).withColumn("random", apart)


def count_kind(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    # A second parameter of the function would get each span's position.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replaces every secret in ``text`` by ``mask``; texts without one stay as they are."""
    spans = F.array_sort(F.concat("known", "random"))
    text = F.col("text")

    def step(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, F.greatest(s["start"].cast("int") - a["at"], F.lit(0)))
        # A secret that begins inside the last one only extends what is left out.
        out = F.when(s["start"] >= a["at"], F.concat(a["out"], before, F.lit(mask))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"].cast("int")).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step,
                        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return (scan_secrets(docs).withColumn("_spans", spans)
            .withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(text))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
