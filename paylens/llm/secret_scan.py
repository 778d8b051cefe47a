"""Secrets in text: known shapes, and strings too random to be words.

Known shapes are assignments to names such as ``password``, cloud access keys
and long hexadecimal strings. Other secrets have no shape, only randomness.
Each long string that mixes letters and digits is tested against ordinary
names, paths and numbered words, which

* use some letters far more often than others (chi-squared uniformity over the
  alphabet of the inferred encoding),
* change seldom between digits, small and capital letters (runs), and
* have neighbours of similar code (serial correlation).

The three results become one p-value. Which p-values count is settled by
false-discovery control within each band of lengths over the whole corpus, as
short strings are many and say little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.components import stored
from paylens.operators.lines import evaluate_once

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Pattern of each kind, and what a match must meet; the order settles equal starts.
KINDS = {
    "assign": (ASSIGN, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda match: F.length(match) >= 20),
    "hex": (r"[0-9a-f]{24,}", lambda match: F.lit(True)),
}
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Share of equal pairs of letters, of changes of character class, and correlation of neighbours in ordinary strings.
EQUAL_PAIRS, CLASS_CHANGES, NEIGHBOURS = 0.065, 0.12, 0.4
FALSE_DISCOVERIES = 0.001
SPANS = "array<struct<start:int,end:int>>"
# Long lists are built in parts of this many items.
CHUNK = 256


def _matches(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of a pattern and the texts between them; both null without a match."""
    found = text.rlike(pattern)
    return (
        F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
        F.when(found, F.split(text, pattern)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK items, so that lists can be built step by step without copying long ones."""
    last = F.floor((F.size(items) - 1) / CHUNK).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * CHUNK + 1, F.lit(CHUNK)))
    return F.when(F.size(items) > 0, cut).otherwise(F.slice(F.array(items), F.lit(1), F.lit(0)))


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of a few whole numbers, all those before it joined into one, 0 for none; and at the end, all of them."""
    start = F.array(F.lit(0))
    return F.aggregate(values, start, lambda done, x: F.array_append(done, join(F.element_at(done, -1), x)))


def _spans(matches: str, gaps: str) -> Column:
    """Start and end, in code points, of each match; an empty array for null."""
    lengths = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(matches)),
        F.col(matches),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")),
    )

    def place(chunk: Column, begin: Column) -> Column:
        return F.aggregate(
            chunk,
            F.struct(begin.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + x["gap"] + x["match"]).alias("at"),
                F.array_append(
                    done["spans"],
                    F.struct((done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + x["match"]).alias("end")),
                ).alias("spans"),
            ),
            lambda done: done["spans"],
        )

    def together(chunks: Column) -> Column:
        sizes = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda done, x: done + x["gap"] + x["match"]))
        begins = _before(sizes, lambda done, size: done + size)
        return F.flatten(F.zip_with(chunks, F.slice(begins, F.lit(1), F.size(chunks)), place))

    placed = _let(lengths, lambda all_lengths: _let(_chunks(all_lengths), together))
    return F.when(F.col(matches).isNotNull(), placed).otherwise(F.array().cast(SPANS))


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether any of ``spans``, sorted and apart from one another, overlaps the span from ``start`` to ``end``.

    The last span that begins before ``end`` is looked for by halving.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    count = F.aggregate(
        steps,
        F.lit(0),
        lambda done, step: done
        + F.when((step <= F.size(spans) - done) & (F.get(spans, done + step - 1)["start"] < end), step).otherwise(0),
    )
    return _let(count, lambda n: (n > 0) & F.coalesce(F.get(spans, n - 1)["end"] > start, F.lit(False)))


def _surprise(word: Column) -> Column:
    """-10 log10 of the chance that an ordinary string looks as random as ``word``, 0 to 400."""
    n = F.length(word).cast("double")
    letters = F.transform(F.slice(F.split(word, ""), F.lit(1), F.length(word)), lambda c: F.ascii(c))
    alphabet = (
        F.when(word.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), F.lit(16.0))
        .when(word.rlike(r"^[A-Z2-7]+=*$"), F.lit(32.0))
        .when(word.rlike(r"^([0-9a-z]+|[0-9A-Z]+)$"), F.lit(36.0))
        .otherwise(F.lit(64.0))
    )

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda done, x: done + value(x))

    def squares(codes: Column) -> Column:
        """Sum of the squared counts of all letters: of k equal ones in a row, the i-th adds 2i - 1."""
        start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))

        def add(done: Column, x: Column) -> Column:
            run = F.when(x == done["last"], done["run"] + 1).otherwise(1)
            return F.struct(x.alias("last"), run.alias("run"), (done["sum"] + 2 * run - 1).alias("sum"))

        return F.aggregate(F.array_sort(codes), start, add, lambda done: done["sum"])

    pairs = n * (n - 1) / 2 * EQUAL_PAIRS
    expected = alphabet / n * (2 * pairs + n) - n
    turns = F.regexp_count(word, F.lit(r"[0-9](?=[A-Za-z])|[a-z](?=[0-9A-Z])|[A-Z](?=[0-9a-z])")).cast("double")
    runs = (turns - (n - 1) * CLASS_CHANGES) / F.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES))

    def judge(codes: Column, mean: Column) -> Column:
        chi = alphabet / n * squares(codes) - n
        uniform = (expected - chi) / (2 * alphabet / n * F.sqrt(pairs))
        spread = total(codes, lambda c: F.pow(c - mean, 2.0))
        neighbours = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
        serial = F.greatest(F.lit(-0.95), F.least(F.lit(0.95), F.coalesce(F.try_divide(total(neighbours, lambda x: x), spread), F.lit(0.95))))
        loose = (F.atanh(F.lit(NEIGHBOURS)) - F.atanh(serial)) * F.sqrt(n - 3)
        return F.greatest(F.lit(0.0), (uniform + runs + loose) / F.sqrt(F.lit(3.0)))

    def tail(z: Column) -> Column:
        """Upper tail of the normal distribution, within a few per cent for z >= 0."""
        return F.least(F.lit(400), F.floor(10 / F.log(F.lit(10.0)) * (F.log(F.lit(2.0)) + 0.717 * z + 0.416 * z * z))).cast("int")

    return _let(letters, lambda codes: _let(total(codes, lambda c: c.cast("double")) / n, lambda mean: _let(judge(codes, mean), tail)))


def _thresholds(candidates: DataFrame, share: float) -> dict[int, int]:
    """Lowest surprise that counts in each band of lengths (Benjamini and Hochberg's rule).

    Only the counts per band and surprise are ranked: at most 401 rows a band,
    and bands double in length, so neither the window nor the driver sees more
    than a few thousand numbers.
    """
    counts = candidates.groupBy("band", "surprise").agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    ranked = counts.select(
        "band",
        "surprise",
        F.sum("n").over(band).alias("all"),
        F.sum("n").over(band.orderBy(F.desc("surprise"))).alias("rank"),
    )
    chance = F.pow(F.lit(10.0), -F.col("surprise") / 10)
    passing = ranked.where(chance * F.col("all") <= share * F.col("rank"))
    return {row.band: row.least for row in passing.groupBy("band").agg(F.min("surprise").alias("least")).collect()}


def _find(docs: DataFrame, kept: Column, false_discoveries: float) -> DataFrame:
    """Each row's ``kept`` value, as ``doc``, and its secrets."""
    text = F.coalesce("text", F.lit(""))
    patterns = {kind: pattern for kind, (pattern, _) in KINDS.items()} | {"random": RUN}
    parts = {}
    for kind, pattern in patterns.items():
        parts[f"{kind}_text"], parts[f"{kind}_gaps"] = _matches(text, pattern)
    found = evaluate_once(docs.select(kept.alias("doc"), text.alias("text")), ("doc",), parts)
    placed = evaluate_once(
        found,
        ("doc", *(f"{kind}_text" for kind in patterns)),
        {f"{kind}_spans": _spans(f"{kind}_text", f"{kind}_gaps") for kind in patterns},
    )

    def good(kind: str, rank: int) -> Column:
        test = KINDS[kind][1]
        return F.filter(
            F.transform(
                f"{kind}_spans",
                lambda span, i: F.when(
                    test(F.get(f"{kind}_text", i)),
                    F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")),
                ),
            ),
            lambda x: x.isNotNull(),
        )

    known = evaluate_once(placed, ("doc", "random_text", "random_spans"), {kind: good(kind, rank) for rank, kind in enumerate(KINDS)})
    mixed = F.filter(
        F.transform(
            "random_spans",
            lambda span, i: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.get("random_text", i).alias("word")),
        ),
        lambda x: x["word"].rlike("[0-9]")
        & x["word"].rlike("[A-Za-z]")
        & ~(_overlaps(F.col("assign"), x["start"], x["end"]) | _overlaps(F.col("access"), x["start"], x["end"]) | _overlaps(F.col("hex"), x["start"], x["end"])),
    )
    candidates = evaluate_once(known, ("doc",), {"known": F.concat(*KINDS), "mixed": mixed})
    strange = F.transform(
        "mixed",
        lambda x: F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            F.floor(F.log2(F.length(x["word"]))).cast("int").alias("band"),
            _surprise(x["word"]).alias("surprise"),
        ),
    )
    judged = stored(evaluate_once(candidates, ("doc", "known"), {"strange": strange}), "secrets")
    least = _thresholds(judged.select(F.inline("strange")), false_discoveries)
    random = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    if least:

        def discovered(x: Column) -> Column:
            verdict = F.lit(False)
            for band, surprise in least.items():
                verdict = verdict | ((x["band"] == band) & (x["surprise"] >= surprise))
            return verdict

        random = F.transform(
            F.filter("strange", discovered),
            lambda x: F.struct(x["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), x["end"].alias("end"), F.lit("random").alias("kind")),
        )
    return evaluate_once(judged, ("doc",), {"secrets": F.sort_array(F.concat("known", random))})


def scan(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """All secrets of each text: one row (doc_id, secrets) per row of ``docs`` (doc_id, text).

    ``secrets`` is an array of (start, rank, end, kind) in code points, end
    exclusive, sorted by start and then in the order assign, access, hex,
    random; rank is the place in that order. A null or empty text has none.
    Matches of one kind never overlap; a random string that overlaps a known
    shape is left out. Repeated rows are scanned each on their own.
    """
    return _find(docs, F.col("doc_id"), false_discoveries).select(F.col("doc").alias("doc_id"), "secrets")


def span_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame, mark: str = "[secret]", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with the secrets of each text replaced by ``mark``; every row and column stays.

    Overlapping secrets become one mark. A null text stays null.
    """
    found = _find(docs, F.struct(*[docs[c] for c in docs.columns]), false_discoveries)
    text = F.col("doc")["text"]

    def clean(chunk: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end`` with the secrets of one chunk replaced."""

        def replace(part: Column) -> Column:
            return F.aggregate(
                chunk,
                F.struct(begin.alias("at"), F.lit("").alias("text")),
                lambda done, s: F.struct(
                    F.greatest(done["at"], s["end"]).alias("at"),
                    F.when(
                        s["start"] >= done["at"],
                        F.concat(done["text"], F.substr(part, done["at"] - begin + 1, s["start"] - done["at"]), F.lit(mark)),
                    )
                    .otherwise(done["text"])
                    .alias("text"),
                ),
                lambda done: done["text"],
            )

        return _let(F.substr(text, begin + 1, end - begin), replace)

    def together(chunks: Column) -> Column:
        ends = F.transform(chunks, lambda c: F.array_max(F.transform(c, lambda s: s["end"])))
        return _let(
            _before(ends, lambda done, end: F.greatest(done, end)),
            lambda at: F.concat(
                F.array_join(F.transform(chunks, lambda c, k: clean(c, F.get(at, k), F.get(at, k + 1))), ""),
                F.substr(text, F.element_at(at, -1) + 1, F.length(text)),
            ),
        )

    cleaned = _let(_chunks(F.col("secrets")), together)
    blanked = F.when(F.size("secrets") > 0, cleaned).otherwise(text).alias("text")
    return found.select(*[blanked if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
