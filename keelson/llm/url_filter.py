"""Allow and block verdicts for URLs from pattern rules, of which only likely ones are tried."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER = r"[^\x00-/:-@\[-`{-\x7f]"
TOKEN = re.compile(f"{LETTER}+")
HOST = re.compile(r"://([^/?#]*)([^?#]*)")
# Rules are held by every task, so a table of rules may have this many at most.
MOST_RULES = 200_000
VERDICT = "struct<host:string,path:string,rule:string,verdict:string>"


@dataclass(frozen=True)
class SiteRule:
    """A host with its subdomains and the start of a path, written together: ``example.com/de/``."""

    site: str
    verdict: str

    @property
    def pattern(self) -> str:
        host, slash, path = self.site.partition("/")
        return rf"(?:[^/]*\.)?{re.escape(host)}\n{re.escape(slash + path)}"


@dataclass(frozen=True)
class PatternRule:
    """A regular expression for the host, a line feed and the path, and the literal words that any match contains."""

    pattern: str
    literals: tuple[str, ...]
    verdict: str = "block"


SITES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)
# Parts of addresses that serve advertisements, trackers, adult pages or gambling rather than text.
PATTERNS = tuple(
    PatternRule(rf"(?s:.*)(?<!{LETTER})(?i:{word})(?!{LETTER})", (word,))
    for word in ("ads", "adserver", "banner", "bets", "casino", "doubleclick", "escort", "gambling", "pills", "poker", "porn", "sex", "tracker", "viagra", "xxx")
)


def read_rules(rules: DataFrame) -> tuple[tuple[SiteRule, ...], tuple[PatternRule, ...]]:
    """Site rules and pattern rules from a table, for ``judge_urls``.

    Columns: ``site`` (host and start of the path), ``pattern`` with ``literals`` (an array
    of the whole words that any match contains; may be null or empty) and ``verdict``. A row has either a
    site or a pattern. Repeated rows count once, and an empty table gives no rules. A row with both or
    neither, another verdict than allow and block, a site without a slash, a pattern that is no regular expression, or
    more than ``MOST_RULES`` rows raise ``ValueError``.
    """
    rows = rules.select("site", "pattern", "literals", "verdict").distinct().limit(MOST_RULES + 1).collect()
    if len(rows) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    sites, patterns = [], []
    for row in rows:
        if (row["site"] is None) == (row["pattern"] is None) or row["verdict"] not in ("allow", "block") or "/" not in (row["site"] or "/"):
            raise ValueError(f"not a rule: {row}")
        if row["site"] is not None:
            sites.append(SiteRule(row["site"], row["verdict"]))
            continue
        try:
            re.compile(row["pattern"])
        except re.error as e:
            raise ValueError(f"not a regular expression: {row['pattern']}") from e
        words = tuple(sorted({t for literal in row["literals"] or () if literal for t in tokens(literal)}))
        patterns.append(PatternRule(row["pattern"], words, row["verdict"]))
    return tuple(sites), tuple(patterns)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lowered, and path; both empty without ``://``."""
    found = HOST.search(url or "")
    if not found:
        return "", ""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]


def tokens(text: str) -> list[str]:
    return [t.lower() for t in TOKEN.findall(text)]


def literals_of(rule: SiteRule | PatternRule) -> tuple[str, ...]:
    """Whole words that an address must contain for the rule to match. The last word of a site's path may go on, so it is left out."""
    if isinstance(rule, PatternRule):
        return rule.literals
    host, slash, path = rule.site.partition("/")
    return (*tokens(host), *tokens(path if path.endswith("/") else path.rpartition("/")[0]))


def token_counts(pages: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """How often each of the rules' own ``words`` occurs in the URLs of all pages."""
    found = F.regexp_extract_all(F.lower("url"), F.lit(r"[^\x00-/:-@\[-`{-\x7f]+"), F.lit(0))
    wanted = F.array_intersect(found, F.array(*map(F.lit, sorted(set(words)))))
    return {r["word"]: r["count"] for r in pages.select(F.explode(wanted).alias("word")).groupBy("word").count().collect()}


def judge_urls(pages: DataFrame, sites: tuple[SiteRule, ...] = SITES, patterns: tuple[PatternRule, ...] = PATTERNS) -> DataFrame:
    """``pages`` with host, path, rule and verdict for ``url``; these replace columns of the same names.

    The longest site rule that fits decides, and ``rule`` names it. Else any
    pattern rule that matches decides, and else the page is allowed; ``rule`` is null
    then. A null URL, or one without ``://``, has an empty host and path, which no
    site rule fits.

    Every rule is filed under the one of its literal words that is rarest among all
    URLs. The words of a URL fetch the rules filed under them, and only those run. A
    pattern without literal words runs on every URL.
    Rules are written by people and sent to every task.
    """
    rules = [*sites, *patterns]
    counts = token_counts(pages, (w for r in rules for w in literals_of(r))) if rules else {}
    index: dict[str, list[tuple[int, str, str | None, str]]] = {}
    for rule in rules:
        rarest = min(literals_of(rule), key=lambda w: (counts.get(w, 0), w), default="")
        site = rule.site if isinstance(rule, SiteRule) else None
        index.setdefault(rarest, []).append((len(site) if site else 0, rule.pattern, site, rule.verdict))
    sent = pages.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(VERDICT)
    def judge(urls: pa.Array) -> pa.Array:
        out = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            address = f"{host}\n{path}"
            likely = sorted((r for t in {"", *tokens(address)} for r in sent.value.get(t, ())), key=lambda r: (-r[0], r[1]))
            first = next((r for r in likely if re.match(r[1], address)), (0, "", None, "allow"))
            out.append({"host": host, "path": path, "rule": first[2], "verdict": first[3]})
        return pa.array(out, pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")]))

    judged = pages.withColumn("__judged", judge.asNondeterministic()(F.make_valid_utf8("url")))
    return judged.withColumns({n: F.col("__judged")[n] for n in ("host", "path", "rule", "verdict")}).drop("__judged")
