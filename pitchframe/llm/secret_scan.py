"""Find credentials in documents by pattern and by how random they look.

Checked patterns give three kinds of span: values assigned to names such as
``password`` or ``api_key``, access-key ids, and long hexadecimal strings.
They are always reported.

Other secrets are found by their randomness.  Every run of 16 or more token
characters with a letter is a candidate.  Its characters suggest an encoding (hexadecimal,
upper case and digits, alphanumeric, or base-64), and three tests measure how
far it is from uniform random symbols of that encoding: chi-squared over the
alphabet, the number of runs above and below the middle, and the correlation of
neighbours.  Short and long candidates are judged apart, because a short string
proves less.  All ordinary words of the corpus are joined and dealt out to the length
bands.  In each band, these strings
say how often text looks this random by chance, and a candidate is reported (kind
``random``) only where the expected share of false finds stays below ``false_share``.

Everything but the small table of score counts runs inside the document's row
with SQL functions.  A null text counts as empty and has no spans; repeated rows
each get their own result; other columns pass through, but for one with the name of
the result, which it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, text_or_empty
from pitchframe.llm.spans import bound, clear_of, found_spans

KINDS = ("assign", "access", "hex")

NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = NAME + r"[A-Za-z0-9+/_.=-]++"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"

#: Symbols of base-64 in the order of their values; a symbol's value is its place.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
HEX_SYMBOLS = "0123456789abcdef"
CODE_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
#: One character for each value, in the order of their codes.
VALUES = "".join(chr(ord("0") + value) for value in range(64))

#: Lower ends of the length bands.
BANDS = (16, 20, 24, 32, 48, 80)
#: Scores are counted in steps of this size, up to ``TOP_STEP`` steps.
STEP, TOP_STEP = 0.25, 400
#: Letters that give one string of ordinary words for each band.
ROUND = sum(BANDS)
TOKEN = "struct<start:int,end:int,band:int,step:int,ordinary:boolean>"


def checked_spans(text: Column, has_run: Column) -> dict[str, Column]:
    """The spans of each kind that pass its check.

    ``has_run`` says whether the text has a candidate; long hexadecimal strings need one.
    """
    return {
        "assign": F.filter(
            found_spans(text, ASSIGN, text.rlike("[:=]")),
            lambda s: F.length(F.regexp_replace(s["match"], "^" + NAME, "")) >= 6,
        ),
        "access": found_spans(text, ACCESS, F.contains(text, F.lit("AKIA"))),
        "hex": found_spans(text, HEX, has_run),
    }


def departure(token: Column) -> Column:
    """How far a string is from random symbols of its encoding; about 0 to 2 when it is random.

    The mean of the absolute normal scores of three tests: chi-squared over the
    alphabet, runs above and below its middle, and correlation of neighbours.
    """
    is_hex, is_code = token.rlike("^[0-9a-f]+$"), token.rlike("^[A-Z0-9]+$")
    symbols = F.when(is_hex, F.lit(HEX_SYMBOLS)).when(is_code, F.lit(CODE_SYMBOLS)).otherwise(F.lit(SYMBOLS))
    k = F.when(is_hex, 16.0).when(is_code, 36.0).when(token.rlike("[+/_=-]"), 64.0).otherwise(62.0)
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_ ", "+//")
    # One character stands for each value, so that a character's code gives the value.
    string = F.struct(F.call_function("translate", plain, symbols, F.lit(VALUES)).alias("s"), k.alias("k"))
    return bound(string, lambda t: F.when(F.length(t["s"]) > 1, _score(t["s"], t["k"])).otherwise(TOP_STEP))


def _score(string: Column, k: Column) -> Column:
    """The score of a string of ``VALUES`` out of ``k`` symbols."""
    n = F.length(string).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(string, "")), F.lit(0.0),
        lambda total, c: total + bound(n - F.length(F.replace(string, c, F.lit(""))), lambda m: m * m),
    )
    chi = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
    # Twice the distance from the middle is a whole number and never 0, so neighbours on
    # different sides have a negative product.  The last character has no next one.
    top = (k - 1).cast("int") + 2 * ord(VALUES[0])
    doubled = bound(top, lambda top: F.transform(F.split(string, ""), lambda c: F.ascii(c) * 2 - top))
    products = bound(doubled, lambda v: F.transform(v, lambda x, i: F.coalesce(x * F.get(v, i + 1), F.lit(0))))

    def of_neighbours(p: Column) -> Column:
        runs = (F.size(F.filter(p, lambda x: x < 0)) - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.aggregate(p, F.lit(0.0), lambda total, x: total + x) / 4 / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.abs(runs) + F.abs(serial)

    return (F.abs(chi) + bound(products, of_neighbours)) / 3


def _band(length: Column) -> Column:
    out = F.lit(BANDS[0])
    for low in BANDS[1:]:
        out = F.when(length >= low, F.lit(low)).otherwise(out)
    return out


def _step(token: Column) -> Column:
    return F.least(F.floor(departure(token) / STEP), F.lit(TOP_STEP)).cast("int")


def joined_words(text: Column) -> Column:
    """All ordinary words of a text, joined and cut into strings of the bands' lengths in turn.

    So every word counts, once.  The text's first words fill up the last strings.
    Words with anything but letters and closing marks are left out.
    """
    words = F.regexp_replace(F.regexp_replace(text, r"(?<!\S)[A-Za-z]*+[^A-Za-z\s.,;:!?]\S*+", ""), "[^A-Za-z]+", "")
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(sum(BANDS[:i]) + 1).alias("at")) for i, b in enumerate(BANDS)])

    def scored(letters: Column) -> Column:
        return F.transform(bands, lambda b: F.struct(
            b["band"].alias("band"), _step(F.substring(letters, b["at"], b["band"])).alias("step"),
            F.lit(True).alias("ordinary"),
        ))

    def rounds(w: Column) -> Column:
        more = F.substring(F.repeat(F.substring(w, 1, ROUND), ROUND // 8 + 1), 1, ROUND - 1)
        return F.regexp_extract_all(F.concat(w, more), F.lit(f".{{{ROUND}}}"), F.lit(0))

    return bound(words, lambda w: F.when(F.length(w) >= 8, F.flatten(F.transform(rounds(w), scored))).otherwise(
        F.array().cast("array<struct<band:int,step:int,ordinary:boolean>>")
    ))


def _has_run(text: Column) -> Column:
    return text.rlike("[A-Za-z0-9+/_=-]{16}")


def _candidates(text: Column, has_run: Column) -> Column:
    """Spans of the candidates with their length band and score in steps."""
    runs = found_spans(text, CANDIDATE, has_run)
    return F.transform(
        F.filter(runs, lambda s: s["match"].rlike("[A-Za-z]")),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            _band(s["end"] - s["start"]).alias("band"),
            _step(s["match"]).alias("step"),
            s["match"].rlike("^[A-Za-z]+$").alias("ordinary"),
        ),
    )


def score_cutoffs(docs: DataFrame, text: str = "text", false_share: float = 0.05) -> dict[int, int]:
    """For each length band, the highest score step at which a candidate counts as random.

    A Benjamini-Hochberg rule over all candidates of the band.  Their p-values come
    from all ordinary words of every document, joined and dealt out to the bands.  Bands where
    nothing passes are left out.
    """
    body = text_or_empty(text)
    tokens = F.transform(
        F.filter(_candidates(body, _has_run(body)), lambda c: ~c["ordinary"]),
        lambda c: F.struct(c["band"].alias("band"), c["step"].alias("step"), c["ordinary"].alias("ordinary")),
    )
    counts = (
        docs.select(F.explode(F.concat(tokens, joined_words(body))).alias("c"))
        .groupBy("c.band", "c.step")
        .agg(F.count_if(F.col("c.ordinary")).alias("words"), F.count_if(~F.col("c.ordinary")).alias("tokens"))
        .collect()
    )
    cutoffs = {}
    for band in {r["band"] for r in counts}:
        own = sorted((r["step"], r["tokens"], r["words"]) for r in counts if r["band"] == band)
        tokens, words = sum(n for _, n, _ in own), sum(w for _, _, w in own)
        found, by_chance = 0, 1
        for step, n, w in own:
            found, by_chance = found + n, by_chance + w
            if found and tokens * by_chance / (words + 1) <= false_share * found:
                cutoffs[band] = step
    return cutoffs


def find_secrets(
    docs: DataFrame, cutoffs: dict[int, int] | None = None, text: str = "text", into: str = "secrets"
) -> DataFrame:
    """Add a column with the spans of each kind: ``assign``, ``access``, ``hex``, ``random``."""
    cutoffs = score_cutoffs(docs, text) if cutoffs is None else cutoffs
    body = text_or_empty(text)
    run = _has_run(body)
    spans = checked_spans(body, run)

    def is_random(c: Column) -> Column:
        passes = F.lit(False)
        for band, step in sorted(cutoffs.items()):
            passes = passes | ((c["band"] == band) & (c["step"] <= step))
        return passes & ~c["ordinary"]

    def judged(t: Column) -> Column:
        taken = F.transform(
            F.concat(*[t[k] for k in KINDS]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
        )
        return F.struct(*[t[k].alias(k) for k in KINDS], clear_of(t["random"], taken, TOKEN).alias("random"))

    random = F.filter(_candidates(body, run), is_random)
    return docs.withColumn(into, bound(F.struct(*[spans[k].alias(k) for k in KINDS], random.alias("random")), judged))


def _in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of ``kinds``."""

    def placed_spans(order: int, kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind"),
            F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("label"),
        ))

    placed = F.concat(*[placed_spans(i, k) for i, k in enumerate(kinds)])
    return F.concat_ws(",", F.transform(F.array_sort(placed), lambda s: s["label"]))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the checked spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "doc_id",
        *[F.size(spans[k]).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_in_order(spans, KINDS), 256).alias("base_sha256"),
        _in_order(spans, (*KINDS, "random")).alias("spans"),
        F.size(spans["random"]).cast("long").alias("n_random"),
    )
