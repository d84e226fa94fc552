"""Find secrets in texts with Spark expressions alone.

Three patterns find credentials that are assigned to a name, access keys and
long hex strings.  Long strings of letters and digits that no pattern covers
are candidates for secrets without a known form: a window slides over each, its
character counts are updated by one character in and one out, and the string
counts as a secret if any window's Shannon entropy reaches the limit of its
character class, unless the allow-list knows the string to be harmless.

Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspend.llm.batches import spread
from adspend.sources.tables import read_table

# kind -> (pattern, group to measure, its least length), in the order of kinds
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
ENTROPY = "entropy"
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"

# Strings that look random but are no secrets: UUIDs, dated or numbered names,
# paths, placeholders and runs of the alphabet.  Random keys hold slashes too,
# so every part of a path has to be a name, a name with a number, or a number.
# Groups repeat without going back (``*+``), so that names of any length pass.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
           r"|^[A-Za-z]+([_/-][A-Za-z]+)*+[_/-]?[0-9]*$"
           r"|^/*(([A-Za-z]+([_-][A-Za-z]+)*+[_-]?[0-9]*|[0-9]{1,8})(/+|$)){3,}+$"
           r"|(?i)example|placeholder|sample|dummy|x{6}|0123456789|abcdefghij")

# character class -> (its characters, window, least entropy in bits a character)
CLASSES = {
    "hex": ("0123456789abcdef", 24, 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 24, 3.9),
}


def _positions(matches: str, gaps: str, kind: int, keep: str) -> str:
    """Spans of ``matches`` from their lengths and those of the ``gaps`` between them."""
    start = f"s.at + length({gaps}[i])"
    end = f"{start} + length({matches}[i])"
    return f"""aggregate(sequence(0, size({matches}) - 1),
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,kind:int,end:int>>)),
        (s, i) -> named_struct('at', {end}, 'spans', if({keep},
            concat(s.spans, array(named_struct('start', {start}, 'kind', {kind}, 'end', {end}))), s.spans)),
        s -> s.spans)"""


def _literal(text: str) -> str:
    return "r'" + text.replace("'", r"\x27") + "'"


def _spans(text: str, pattern: str, kind: int, keep: str, group: int = 0) -> str:
    """Spans of the pattern's leftmost matches that do not overlap; ``keep`` tests ``w[i]``, the group's text."""
    p, none = _literal(pattern), "cast(array() as array<struct<start:int,kind:int,end:int>>)"
    found = f"""transform(array(named_struct('m', regexp_extract_all({text}, {p}, 0),
        'w', regexp_extract_all({text}, {p}, {group}), 'g', split({text}, {p}, -1))),
        f -> {_positions('f.m', 'f.g', kind, keep.replace('w[i]', 'f.w[i]'))})[0]"""
    return f"if({text} rlike {p}, {found}, {none})"


def _entropy(chars: str, alphabet: str, window: int) -> str:
    """The highest Shannon entropy of any ``window`` neighbouring characters of an array, in bits.

    A window's entropy is log2(w) - sum(n * log2(n)) / w over its counts n; the
    sum changes only by the counts of the characters that come in and go out.
    """
    term = lambda n: f"if({n} > 1, {n} * log2({n}), 0D)"
    counts, come, gone = "s.counts", "c.come", "c.gone"
    step = f"""if({come} = {gone}, s.total, s.total + {term(f'({counts}[{come}] + 1)')} - {term(f'{counts}[{come}]')}
        - {term(f'{counts}[{gone}]')} + {term(f'({counts}[{gone}] - 1)')})"""
    # position 0 of the counts stands for "no character yet" and always counts 0
    return f"""transform(array({chars}), chars -> log2({window}) - aggregate(
        transform(chars, (x, at) -> named_struct('at', at, 'come', locate(x, '{alphabet}'),
            'gone', if(at >= {window}, locate(chars[at - {window}], '{alphabet}'), 0))),
        named_struct('counts', array_repeat(0, {len(alphabet) + 1}), 'total', 0D, 'least', double('infinity')),
        (s, c) -> transform(array({step}), total -> named_struct(
            'counts', transform(s.counts, (n, k) -> n + int(k = {come}) - int(k = {gone} and k > 0)),
            'total', total, 'least', if(c.at >= {window - 1}, least(s.least, total), s.least)))[0],
        s -> s.least) / {window})[0]"""


def secret_spans(text: str) -> Column:
    """Spans (start, kind, end) of all secrets in a text column, by start and then kind.

    Kinds count from 0 in the order of ``KINDS``; ``ENTROPY`` comes last.
    """
    base = ", ".join(_spans(text, p, k, f"length(w[i]) >= {least}", group)
                     for k, (p, group, least) in enumerate(KINDS.values()))
    (hexes, hex_window, hex_least), (others, window, least) = CLASSES["hex"], CLASSES["base64"]
    random = f"""w[i] rlike '[0-9]' and w[i] rlike '[A-Za-z]' and not w[i] rlike {_literal(ALLOWED)}
        and if(w[i] rlike '^[0-9A-Fa-f]+$', {_entropy("split(lower(w[i]), '')", hexes, hex_window)} >= {hex_least},
               {_entropy("split(w[i], '')", others, window)} >= {least})"""
    candidates = _spans(text, CANDIDATE, len(KINDS), random)
    return F.expr(f"""transform(array(concat({base})), b -> array_sort(concat(b, filter({candidates},
        e -> not exists(b, x -> x.start < e.end and e.start < x.end)))))[0]""")


def joined(spans: str, only_base: bool = False) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = ", ".join(f"'{k}'" for k in [*KINDS, ENTROPY])
    chosen = f"filter({spans}, s -> s.kind < {len(KINDS)})" if only_base else spans
    return F.expr(f"array_join(transform({chosen}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the array of spans, to ``docs`` (text).

    Null and empty texts have none.  Rows and other columns stay as they are,
    but for a column that is itself named ``secrets``, which is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.withColumn("_scanned", text).withColumn("secrets", secret_spans("_scanned")).drop("_scanned"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; texts without one are left as they are."""
    found = find_secrets(docs)
    # a span that overlaps the one before it adds only what lies beyond
    cut = F.expr(f"""aggregate(secrets, named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (s, x) -> named_struct('at', greatest(s.at, x.end), 'parts', if(x.start >= s.at,
            concat(s.parts, array(substring(text, s.at + 1, x.start - s.at), '{mark}')), s.parts)),
        s -> concat(array_join(s.parts, ''), substring(text, s.at + 1)))""")
    return found.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text"))).drop("secrets")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of secret in every document, and where they lie."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.expr(f"cast(size(filter(secrets, s -> s.kind = {k})) as bigint)")
    return find_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(joined("secrets", only_base=True), 256).alias("base_sha256"), joined("secrets").alias("spans"))
