r"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find the clear cases.  They miss what runs into its
neighbours, such as a card number right after a phone number, or is written to
avoid them.  Looser generators propose such spans, also overlapping ones, and
boosted trees judge each that passes the checks by its format and what stands around
it.  The trees learn from what the strict patterns accept and from made-up examples,
among them prose and reference numbers that pass the checks but are no personal data.
The threshold is calibrated on examples kept out of the fit.

All work on texts is Spark SQL; only a bounded sample of span features is collected
to fit the trees, which then become a SQL expression.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.llm import boosted_trees
from equistat.session import job_dir

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
#: Kind, a cheap test that a text can hold it, and the pattern.  Possessive
#: repeats and the looks behind keep the matches of the plain patterns, but take
#: linear time and constant stack on very long runs.
STRICT = (
    (0, "contains(text, '@')", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"),
    (1, r"text rlike r'[0-9]\.[0-9]'", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    (2, "text rlike r'[0-9][ -]?[0-9]'", r"[0-9](?:[ -]?[0-9])++"),
    (3, "contains(text, '+')", r"\+[0-9][ ().0-9-]+[0-9]"),
)
LOOSE = (
    (0, r"text rlike r'[(\[]at[)\]]'", rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?{_LABEL}++(?: ?(?:\.|[(\[]dot[)\]]) ?{_LABEL}++)++"),
    (1, r"text rlike r'[0-9]\.[0-9]'", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"),
    (2, "text rlike '[0-9]{7}'", "(?<![0-9A-Za-z])[0-9]{7,19}(?![0-9A-Za-z])"),
    (2, "text rlike '[0-9]{4}[ -][0-9]{4}'", "(?<![0-9A-Za-z])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9A-Za-z])"),
    (3, "contains(text, '+')", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?![0-9])"),
    (3, "contains(text, ') ')", r"(?<![0-9+] ?)\([0-9]{3}\) [0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)
#: Features of a span, and whether more of one may only speak for (1) or against (-1) personal data.
FEATURES = {
    "kind": 0, "digits": 0, "letters": 0, "others": 0, "before": 0, "after": 0, "named": 1, "sentence": -1, "reference": -1,
}
#: ``lead`` is the text before the span, up to 30 characters, ``next`` the character after it.
_SPAN = "struct<low: int, loose: int, high: int, kind: int, hit: string, lead: string, next: string>"
#: Words that announce personal data; any language's own can be added.
_NAMES = "mail|card|phone|tel|call|contact|address"
#: Words that announce other numbers.
_REFERENCES = r"\\b(?:ref|order|invoice|serial|ticket|isbn|item|part|batch|version)"


def _running(items: str, start: str, step: str, out: str, kind: str) -> str:
    """For every item ``x``, ``out`` (of type ``kind``) from it and the state ``a`` that the items before it left.

    Appending copies an array, so results are gathered in short arrays first; the time
    then hardly grows faster than the number of items.
    """
    return f"""transform(array({items}), v -> flatten(aggregate(
        sequence(0, size(v) div 128),
        named_struct('a', {start}, 'out', cast(array() as array<array<{kind}>>)),
        (done, k) -> transform(array(aggregate(
            slice(v, k * 128 + 1, 128),
            named_struct('a', done.a, 'out', cast(array() as array<{kind}>)),
            (part, x) -> transform(array(part.a), a -> named_struct('a', {step}, 'out', array_append(part.out, {out})))[0]
        )), part -> named_struct('a', part.a, 'out', array_append(done.out, part.out)))[0],
        done -> done.out)))[0]"""


def _located(kind: int, test: str, pattern: str, loose: int) -> str:
    """All matches of a pattern with their places in code points.

    Splitting by the pattern gives the gaps between the matches; adding up their
    lengths gives the places, which no built-in function returns.
    """
    matches = f"""transform(
        array(named_struct('gaps', split(text, r'{pattern}', -1), 'hits', regexp_extract_all(text, r'{pattern}', 0))),
        m -> transform(m.hits, (hit, i) -> named_struct('gap', m.gaps[i], 'hit', hit,
            'next', left(concat(m.gaps[i + 1], coalesce(get(m.hits, i + 1), '')), 1))))[0]"""
    spans = _running(
        matches,
        "named_struct('at', 0, 'tail', '')",
        "named_struct('at', a.at + length(x.gap) + length(x.hit), 'tail', right(concat(a.tail, x.gap, x.hit), 30))",
        f"""named_struct('low', a.at + length(x.gap), 'loose', {loose}, 'high', a.at + length(x.gap) + length(x.hit),
            'kind', {kind}, 'hit', x.hit, 'lead', right(concat(a.tail, x.gap), 30), 'next', x.next)""",
        _SPAN,
    )
    return f"if({test}, {spans}, cast(array() as array<{_SPAN}>))"


def _apart(base: str, loose: str) -> str:
    """The loose spans that overlap no base span.

    In the order of their starts, it is enough to know how far the base spans before
    one reach, and, going backwards, where the next base span begins.  Of equal spans, one stays.
    """
    ordered = f"transform(array(array_sort(concat({base}, {loose}))), v -> filter(v, (x, i) -> i = 0 or x <> get(v, i - 1)))[0]"
    judged = f"struct<s: {_SPAN}, free: boolean>"
    ahead = _running(
        ordered, "0", "if(x.loose = 0, greatest(a, x.high), a)",
        "named_struct('s', x, 'free', x.loose = 1 and a <= x.low)", judged,
    )
    back = _running(
        f"reverse({ahead})", "2147483647", "if(x.s.loose = 0, least(a, x.s.low), a)",
        "named_struct('s', x.s, 'free', x.free and a >= x.s.high)", judged,
    )
    return f"transform(filter({back}, x -> x.free), x -> x.s)"


def _checks(s: str) -> str:
    """Whether a span's digits are possible: octets, check digit, or their number.

    Without a country's code, area and exchange do not begin with 0 or 1.
    """
    return f"""case {s}.kind
        when 1 then forall(split({s}.hit, '[.]'), p -> length(trim(leading '0' from p)) <= 3
            and int(concat('0', left(trim(leading '0' from p), 3))) <= 255)
        when 2 then length(regexp_replace({s}.hit, '[ -]', '')) between 13 and 19
            and luhn_check(regexp_replace({s}.hit, '[ -]', ''))
        when 3 then length(regexp_replace({s}.hit, '[^0-9]', '')) between 9 and 15
            and (startswith({s}.hit, '+') or {s}.hit rlike '^.[2-9][0-9]+. [2-9]')
        else true end"""


_SIDE = "case when {c} = '' or {c} rlike '^[ \n\t\r]' then 0 when {c} rlike '^[0-9]' then 1 when {c} rlike '^[A-Za-z]' then 2 else 3 end"


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds to the text ``base``, the strict spans, and ``loose``, further ones with their features."""
    found = docs.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    strict, loose = (
        f"concat({', '.join(_located(*p, loose=i) for p in patterns)})" for i, patterns in enumerate((STRICT, LOOSE))
    )
    found = found.withColumn("base", F.expr(f"filter({strict}, s -> {_checks('s')})"))
    found = found.withColumn("loose", F.expr(_apart("base", loose)))
    features = f"""s -> named_struct(
        'kind', s.kind, 'low', s.low, 'high', s.high,
        'digits', length(regexp_replace(s.hit, '[^0-9]', '')), 'letters', length(regexp_replace(s.hit, '[^A-Za-z]', '')),
        'others', length(regexp_replace(s.hit, '[0-9A-Za-z]', '')), 'checks', int({_checks('s')}),
        'before', {_SIDE.format(c="right(s.lead, 1)")},
        'after', {_SIDE.format(c='s.next')},
        'named', int(lower(s.lead) rlike '{_NAMES}'), 'sentence', int(s.hit rlike '[^ ][.] |[.] [A-Z]'),
        'reference', int(lower(s.lead) rlike '{_REFERENCES}'))"""
    return found.withColumn("base", F.expr(f"transform(base, {features})")).withColumn("loose", F.expr(f"transform(loose, {features})"))


def _examples(each: int = 60) -> list[tuple[str, int]]:
    """Made-up texts whose loose spans all are personal data (1) or all are not (0)."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghijklmnoprstuvw") for _ in range(rnd.randint(2, 9)))
    digits = lambda n: "".join(rnd.choice("23456789") for _ in range(n))

    def card() -> str:
        body = digits(15)
        total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(body))
        return f"{body}{-total % 10}"

    out = []
    for _ in range(each):
        at, dot = rnd.choice([("(at)", "."), ("[at]", "[dot]"), ("(at)", "(dot)")])
        gap = rnd.choice(["", " "])
        host = f"{word()}{gap if dot != '.' else ''}{dot}{gap if dot != '.' else ''}{rnd.choice(['com', 'org', 'net', 'de'])}"
        local = f"{word()}{rnd.choice(['', '.' + word(), digits(2)])}"
        phone = f"({digits(3)}) {digits(3)}-{digits(4)}"
        notice = rnd.choice(["ref", "order", "invoice", "serial", "ticket", "item", "part", "batch"])
        lead = rnd.choice([word(), word(), "call", "contact", "mail"])
        out += [
            (f"{lead} {local}{gap}{at}{gap}{host} {word()}", 1),
            (f"{lead} {phone} {word()}", 1),
            (f"{lead} {digits(4)} {card()} {word()}", 1),
            (f"{lead} +1 {phone} {digits(2)}.{digits(2)}.{digits(2)}.{digits(2)}", 1),
            (f"{lead} {word()} (at) {word()}. {word().capitalize()} {word()}", 0),
            (f"{word()} {word()} [at] {word()}. {word()} {word()}", 0),
            (f"{word()} {notice} {phone} {word()}", 0),
            (f"{word()} {notice} {digits(8)} {card()} {word()}", 0),
            (f"{word()} {notice} +1 {phone} {digits(2)}.{digits(2)}.{digits(2)}.{digits(2)}", 0),
        ]
    return out


def _fit(spans: DataFrame, sample_rows: int, precision: float) -> tuple[str, float]:
    """The trees as SQL over a span ``s``, and the log-odds a span needs."""
    drawn = spans.select(F.explode("base").alias("s")).select("s.*")
    drawn = drawn.orderBy(F.xxhash64(*drawn.columns), "low").limit(sample_rows)
    text, y = zip(*_examples(), strict=True)
    # an Arrow table needs no Python worker
    made = _with_spans(spans.sparkSession.createDataFrame(pa.table({"text": text, "y": y})), "text")
    made = made.select("y", F.explode("loose").alias("s")).where("s.checks = 1").select("s.*", "y")
    rows = [[r[f] for f in FEATURES] + [r["y"]] for r in made.collect()]
    n = len(rows)
    rows = np.array(rows + [[r[f] for f in FEATURES] + [1] for r in drawn.collect()], float)
    x, y = rows[:, :-1], rows[:, -1]
    # only examples, since all spans from the strict patterns are personal data
    held = (np.arange(len(y)) < n) & (np.random.default_rng(5).random(len(y)) < 0.25)
    signs = list(FEATURES.values())
    margin = boosted_trees.fit(x[~held], y[~held], signs, trees=20).margin(x[held])
    # the lowest log-odds from which on enough of the held-out spans are personal data
    order = np.argsort(-margin, kind="stable")
    right = np.cumsum(y[held][order]) / np.arange(1, held.sum() + 1)
    good = np.flatnonzero(right >= precision)
    threshold = max(0.0, float(margin[order][good[-1]])) if len(good) else float("inf")
    return boosted_trees.fit(x, y, signs, trees=20).to_sql([f"s.{f}" for f in FEATURES]), min(threshold, 1e9)


def _chosen(spans: DataFrame, model: tuple[str, float]) -> DataFrame:
    """Replaces ``loose`` by ``added``: what the trees accept, the best of overlapping spans."""
    score, threshold = model
    scored = f"""array_sort(filter(transform(loose, s -> named_struct('low', s.low, 'high', s.high, 'kind', s.kind,
        'checks', s.checks, 'score', {score})), s -> s.checks = 1 and s.score >= {threshold!r}D))"""
    # spans can only overlap within a run that no gap interrupts
    first = _running("scored", "0", "greatest(a, x.high)", "a <= x.low", "boolean")
    starts = f"filter(transform({first}, (new, i) -> if(new, i + 1, 0)), i -> i > 0)"
    runs = "transform(starts, (at, i) -> slice(scored, at, coalesce(get(starts, i + 1), size(scored) + 1) - at))"
    best = f"""flatten(transform({runs}, run -> filter(run, s -> not exists(run, o -> o.low < s.high and s.low < o.high and
        (o.score > s.score or o.score = s.score and (o.high - o.low > s.high - s.low
            or o.high - o.low = s.high - s.low and (o.low < s.low or o.low = s.low and o.kind < s.kind)))))))"""
    plain = "s -> named_struct('kind', s.kind, 'low', s.low, 'high', s.high)"
    chosen = spans.withColumn("scored", F.expr(scored)).withColumn("starts", F.expr(starts)).withColumn("added", F.expr(f"transform({best}, {plain})"))
    return chosen.withColumn("base", F.expr(f"transform(base, {plain})")).drop("scored", "starts", "loose")


def _listed(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform(array_sort({spans}), s -> concat_ws(':', array({names})[s.kind], s.low, s.high)), ',')"


def find_personal_data(
    docs: DataFrame, *, sample_rows: int = 20_000, precision: float = 0.98, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``base`` and ``added`` spans.

    A span has a ``kind`` (place in KINDS), ``low`` and ``high``, in code points, the
    end exclusive.  Strict spans of different kinds may overlap; added ones overlap
    none.  Null texts count as empty.  The trees are fitted on at most ``sample_rows``
    strict spans of the documents given, and on examples.
    """
    path = job_dir(docs.sparkSession, "personal_data")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    _with_spans(texts, "text").select("id", "base", "loose").write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    return _chosen(spans, _fit(spans, sample_rows, precision)).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, *, sample_rows: int = 20_000, precision: float = 0.98, text_col: str = "text") -> DataFrame:
    """The documents with their columns, personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced together, under the first one's kind.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    path = job_dir(docs.sparkSession, "personal_data")
    _with_spans(texts, "text").select("base", "loose").where("size(base) + size(loose) > 0").write.parquet(path)
    model = _fit(docs.sparkSession.read.parquet(path), sample_rows, precision)
    names = ", ".join(f"'<{k.upper()}>'" for k in KINDS)
    found = _chosen(_with_spans(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), "text"), model)
    # some spans at a time, each group with its own stretch of the text, since long strings are slow to cut
    clean = f"""transform(
        array(array_sort(transform(concat(base, added), s -> named_struct('low', s.low, 'high', s.high, 'kind', s.kind)))),
        v -> aggregate(sequence(0, size(v) div 128), named_struct('at', 0, 'out', cast(array() as array<string>)),
            (done, k) -> transform(array(slice(v, k * 128 + 1, 128)), part -> transform(
                array(substring(text, done.at + 1, coalesce(array_max(transform(part, s -> s.high)), 0) - done.at)),
                stretch -> aggregate(part, named_struct('at', done.at, 'out', ''),
                    (a, s) -> if(s.low < a.at, named_struct('at', greatest(a.at, s.high), 'out', a.out), named_struct(
                        'at', s.high,
                        'out', concat(a.out, substring(stretch, a.at - done.at + 1, s.low - a.at), array({names})[s.kind]))),
                    a -> named_struct('at', a.at, 'out', array_append(done.out, a.out))))[0])[0],
            done -> concat(array_join(done.out, ''), substring(text, done.at + 1))))[0]"""
    new = F.when(F.expr("size(base) + size(added) = 0"), F.col("row")[text_col]).otherwise(F.expr(clean))
    return found.withColumn("new", new).select(
        *[F.col("new").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All personal data in the corpus: counts, a digest of the strict spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = {i})))").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    digest = F.sha2(F.expr(_listed("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.expr(_listed("concat(base, added)")).alias("spans"))
