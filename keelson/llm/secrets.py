"""Finding credentials in texts: by the names and prefixes they come with, and by how random they look."""

from __future__ import annotations

import re
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 20
CLEARED_BY_MISTAKE = 0.05

# Encodings a key may be written in, narrowest first: its symbols, and what a string must hold to be read as one.
ENCODINGS = (
    ("0123456789abcdef", re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+")),
    ("0123456789ABCDEF", re.compile(r"(?=.*[0-9])(?=.*[A-F])[0-9A-F]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", re.compile(r"(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+")),
    ("abcdefghijklmnopqrstuvwxyz234567", re.compile(r"(?=.*[2-7])(?=.*[a-z])[a-z2-7]+")),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", re.compile(r"(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+")),
    ("0123456789abcdefghijklmnopqrstuvwxyz", re.compile(r"(?=.*[0-9])(?=.*[a-z])[0-9a-z]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+")),
)
UUID = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# What may be a key in a run: all between two equals signs, with the padding at the end of the run, or the longest strings in fewer symbols.
PARTS = (re.compile(r"[^=]+(?:=+\Z)?"), UUID, *(re.compile(f"[A-Za-z0-9{more}]{{{SHORTEST},}}") for more in ("+/", "_-", "")))
RUN_SYMBOLS = np.array([chr(c).isalnum() or chr(c) in "+/=_-" for c in range(128)] + [False])
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
CANDIDATE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64()), ("p", pa.float64())])
FOUND = "struct<base:array<struct<kind:string,start:bigint,end:bigint>>,candidates:array<struct<start:bigint,end:bigint,bits:double,p:double>>>"


def long_runs(text: str) -> list[tuple[int, int]]:
    """Runs of at least ``SHORTEST`` symbols that keys are written with."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = RUN_SYMBOLS[np.minimum(codes, 128)]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    wide = ends - starts >= SHORTEST
    return list(zip(starts[wide].tolist(), ends[wide].tolist(), strict=True))


def known_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Named assignments, access key ids and long hexadecimal strings; per kind from the left, without overlaps."""
    folded = text.encode().lower()
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6] if any(n in folded for n in NAMES) else []
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        spans += [(kind, m.start(), m.end()) for a, b in runs for m in pattern.finditer(text, a, b)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def randomness(word: str) -> tuple[float, float] | None:
    """(bits, p) for a string in a known encoding: how likely a random string is to look as irregular as this one.

    Three tests are joined by Fisher's method: chi-squared for equal use of the
    symbols, the number of runs above and below the middle of the alphabet, and the
    correlation of neighbours. None when no encoding fits.
    """
    body = word.rstrip("=")
    if UUID.fullmatch(body):
        body = body.replace("-", "").lower()
    symbols = next((s for s, fits in ENCODINGS if fits.fullmatch(body)), None)
    if not symbols or len(body) < SHORTEST:
        return None
    n, k = len(body), len(symbols)
    codes = np.array([symbols.index(c) for c in body])
    chi2 = k / n * float((np.bincount(codes, minlength=k) ** 2).sum()) - n
    p_even = erfc((chi2 - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n) / sqrt(2)) / 2
    high = codes >= k // 2
    up = int(high.sum())
    mean = 2 * up * (n - up) / n + 1
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    p_runs = erfc(abs(int((high[1:] != high[:-1]).sum()) + 1 - mean) / spread / sqrt(2)) if 0 < up < n else 2.0 ** (1 - n)
    centred = codes - codes.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max(float((centred**2).sum()), 1e-9))
    p_serial = erfc(abs(serial + 1 / n) * sqrt(n) / sqrt(2))
    half = -sum(log(max(p, 1e-90)) for p in (p_even, p_runs, p_serial))
    return n * log(k, 2), exp(-half) * (1 + half + half * half / 2)


def random_parts(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> list[dict]:
    """The parts of a run that fit an encoding, with their ``randomness``: UUIDs first, then from the longest, none over another or over ``taken``."""
    parts = {m.span() for pattern in PARTS for m in pattern.finditer(text, start, end) if m.end() - m.start() >= SHORTEST}
    taken, found = list(taken), []
    for a, b in sorted(parts, key=lambda p: (not UUID.fullmatch(text, *p), p[0] - p[1], p)):
        if not any(x < b and a < y for x, y in taken) and (tested := randomness(text[a:b])):
            taken.append((a, b))
            found.append({"start": a, "end": b, "bits": tested[0], "p": tested[1]})
    return found


def scan(text: str | None) -> dict[str, list[dict]]:
    text = text or ""
    runs = long_runs(text)
    base = known_spans(text, runs)
    taken = [(start, end) for _, start, end in base]
    candidates = [c for a, b in runs for c in random_parts(text, a, b, [(x, y) for x, y in taken if x < b and a < y])]
    return {"base": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in base], "candidates": candidates}


def level(candidate: Column) -> Column:
    """Hundredths of the decimal logarithm of p times bits: short strings are easier to clear than long ones."""
    return F.floor(100 * F.log10(F.greatest(candidate["p"], F.lit(1e-300)) * candidate["bits"])).cast("int")


def clearing_level(found: DataFrame, share: float) -> int:
    """Highest level at which candidates are cleared as ordinary strings.

    The Benjamini-Hochberg rule over the candidates of all documents, with weights
    in inverse proportion to their bits: of those cleared, at most ``share`` are
    expected to be random after all. Only counts per level reach the driver.
    """
    each = found.select(F.explode("candidates").alias("c"))
    rows = each.groupBy(level(F.col("c")).alias("level")).agg(F.count("*").alias("n"), F.sum(1 / F.col("c.bits")).alias("inverse")).orderBy("level").collect()
    total, inverse, rank, cleared = sum(r["n"] for r in rows), sum(r["inverse"] for r in rows), 0, -(10**6)
    for row in rows:
        rank += row["n"]
        if 10 ** ((row["level"] + 1) / 100) * inverse / total <= share * rank / total:
            cleared = row["level"]
    return cleared


def find_secrets(docs: DataFrame, cleared_by_mistake: float = CLEARED_BY_MISTAKE) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: kind, start and end of each secret, in code points.

    Kinds are assign (a value given to a password, secret, token or key), access
    (an access key id), hex, and random: any other long string in an encoding of
    keys that randomness tests don't clear as an ordinary one. Null and empty texts
    have no spans; bytes that are not UTF-8 are read as U+FFFD; an empty table gives an empty result.
    """

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py()) for t in texts], pa.struct([("base", pa.list_(SPAN)), ("candidates", pa.list_(CANDIDATE))]))

    found = stored(docs.select("doc_id", search.asNondeterministic()(F.make_valid_utf8("text")).alias("found")).select("doc_id", "found.*"), "secret-candidates")
    cleared = clearing_level(found, cleared_by_mistake)
    left = F.filter("candidates", lambda c: level(c) > cleared)
    random = F.transform(left, lambda c: F.struct(F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat("base", random), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("doc_id", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
