"""Allowing or blocking pages by URL rules.

A rule is a host and a path prefix such as ``example.com/en/``; ``*`` stands for
any characters. It fits the host, its subdomains and every path that begins so, or
with a final ``|`` only paths that end there, with or without a last slash.
Each rule is filed under the rarest of its literal tokens; a URL's tokens fetch
the few rules that could fit, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.columns import ascii_lower

TOKEN_BREAK = r"[^0-9A-Za-z]+"

# Hosts and paths of advertising, tracking and machine-made pages, blocked where
# no other rule speaks.
GENERAL_BLOCKS = """
doubleclick.net/ googlesyndication.com/ googletagmanager.com/ adnxs.com/ taboola.com/
outbrain.com/ criteo.com/ scorecardresearch.com/ */ads/ */adserver/ */banner/ */popunder/
*/cgi-bin/ */wp-login.php */xmlrpc.php */cart/checkout */user/login */search| */*/search|
""".split()

# Words of hosts for adults, gambling, advertising, pirated goods and spam.
HOST_WORDS = """
adult adults camgirls erotic erotica escorts fetish hentai hardcore milf nude nudes porn porno
pornhub sex sexcam sexcams sexy xhamster xnxx xvideos xxx youporn
888casino baccarat bet bet365 bets betting bingo blackjack bookmaker bookmakers casino casinos
gambling jackpot jackpots lotto poker pokerstars roulette slots sportsbook
ads adserver adtrack popunder crackz keygen keygens warez cialis viagra payday
""".split()


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for URLs that fit ``pattern``; ``general`` rules only advise.

    With ``host_word`` the pattern is a single word, in lower case, and fits every
    host that has it between dots, hyphens or other signs.
    """

    verdict: str
    pattern: str
    general: bool = False
    host_word: bool = False

    def expression(self) -> str:
        """A regular expression over host and path written together."""
        if self.host_word:
            return rf"^(?:[^/]*[^0-9A-Za-z/])?{self.pattern}(?![0-9A-Za-z])"
        host, slash, path = self.pattern.partition("/")
        any_host = host in ("", "*")
        wild = lambda text, by: by.join(re.escape(part) for part in text.split("*"))
        start = r"^[^/]*" if any_host else r"^(?:[^/]*\.)?" + wild(host, r"[^/]*")
        end = r"/?\z" if path.endswith("|") else ""
        return start + wild(slash + path.removesuffix("|"), ".*") + end

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL has: those cut off on both sides."""
        if self.host_word:
            return [self.pattern]
        closed = re.findall(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])", self.pattern)
        return closed or [""]


GENERAL_RULES = [UrlRule("block", pattern, general=True) for pattern in GENERAL_BLOCKS] + [
    UrlRule("block", word, general=True, host_word=True) for word in HOST_WORDS
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", ""))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A[^?#]*", 0)
    host = F.regexp_extract(rest, r"\A[^/]*", 0)
    return ascii_lower(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, advice, verdict`` of every row.

    The longest fitting rule decides and is named in ``rule``; where none fits, a
    general rule's ``advice`` counts, else the page is allowed. Null or broken
    URLs have an empty host and path and are allowed. Repeated rows are judged
    alike.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    tokens = F.array_union(F.split(address, TOKEN_BREAK), F.array(F.lit("")))
    urls = parts.select(
        "*",
        F.monotonically_increasing_id().alias("row"),
        address.alias("address"),
        F.array_distinct(tokens).alias("tokens"),
    )
    # The rules are a fixed list, so their tokens and counts are a bounded lookup.
    wanted = sorted({t for r in rules for t in r.tokens()})
    counts = (
        urls.select(F.explode("tokens").alias("token"))
        .where(F.col("token").isin(wanted))
        .groupBy("token")
        .count()
    )
    seen = {row.token: row["count"] for row in counts.collect()}
    index = spark.createDataFrame(
        [
            (min(r.tokens(), key=lambda t: (seen.get(t, 0), t)), r.pattern, r.verdict, r.general, r.expression())
            for r in rules
        ],
        "token string, pattern string, rule_verdict string, general boolean, expression string",
    )
    candidates = urls.select("*", F.explode("tokens").alias("token")).join(
        F.broadcast(index), "token", "left"
    )
    fits = F.expr("address rlike expression")
    found = F.when(fits, F.struct(F.length("pattern"), "pattern", "rule_verdict"))
    best = candidates.groupBy("row").agg(
        F.first("page_id").alias("page_id"),
        F.first("host").alias("host"),
        F.first("path").alias("path"),
        F.max(F.when(~F.col("general"), found)).alias("exact"),
        F.max(F.when(F.col("general"), found)).alias("other"),
    )
    return best.select(
        "page_id",
        "host",
        "path",
        F.col("exact.pattern").alias("rule"),
        F.col("other.pattern").alias("advice"),
        F.coalesce("exact.rule_verdict", "other.rule_verdict", F.lit("allow")).alias("verdict"),
    )
