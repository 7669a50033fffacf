"""Judge page addresses by rules that are looked up through their rarest word.

A rule is a host and path to allow or block, or a pattern. Running every
pattern on every address would grow with both. Instead each rule is filed under
the one of its literal words that the fewest addresses contain; the words of an
address fetch the rules filed under them, and only those patterns run.

Several rules may fit: stated rules win over patterns, longer ones over shorter
ones, and block wins a tie. Null addresses and those without ``://`` have an
empty host and path and are allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Verdict, and host and path: the host's subdomains and all longer paths are meant too.
STATED_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Words that, as whole words of a host name, mark addresses not worth reading.
BLOCKED_HOST_WORDS = (
    "spam", "casino", "pills", "viagra", "porn", "xxx", "adult", "escort", "betting", "bets",
    "lottery", "torrent", "warez", "ads", "adserver", "doubleclick", "malware", "phishing",
)
WORD_BREAK = "[^a-z0-9]+"


def rule_table(spark: SparkSession, stated=STATED_RULES, blocked_words=BLOCKED_HOST_WORDS) -> DataFrame:
    """Rules with their pattern over host and path, and the words every match contains.

    A path is empty or begins with a slash, which no host contains.
    """
    rows = []
    for verdict, rule in stated:
        host, slash, path = rule.partition("/")
        whole = path[:len(path) - len(re.split(WORD_BREAK, path)[-1])]
        words = [w for w in re.split(WORD_BREAK, f"{host}/{whole}".lower()) if w]
        rows.append((rule, verdict, rf"^([^/]*\.)?{re.escape(host + slash + path)}", words, True))
    for word in blocked_words:
        rows.append((word, "block", rf"^([^/]*[.-])?{re.escape(word)}[.-]", [word], False))
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, words array<string>, stated boolean")


def with_host_and_path(pages: DataFrame, *others: str) -> DataFrame:
    """``page_id`` with the host, in lower case, and the path of ``url``, and other columns."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.select(F.col("page_id").cast("long"), rest.alias("rest"), *others)
            .select("page_id",
                    F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), letters, letters.lower()).alias("host"),
                    F.regexp_extract("rest", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"), *others))


def judge_addresses(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per row of ``pages`` its host, path, the stated rule that decides, and the verdict."""
    parts = with_host_and_path(pages)
    addresses = parts.select("host", "path").distinct()
    words = addresses.select(
        "host", "path", F.explode(F.array_distinct(F.split(F.lower(F.concat_ws("/", "host", "path")), WORD_BREAK))).alias("word"))

    rule_words = rules.select("rule", F.explode("words").alias("word"))
    counts = (words.join(rule_words.select("word").distinct(), "word").groupBy("word").count())
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("count", F.lit(0)), F.length("word").desc(), "word")
    index = (rule_words.join(counts, "word", "left").withColumn("place", F.row_number().over(rarest))
             .where("place = 1").select("rule", "word").join(rules.drop("words"), "rule"))

    order = F.struct("stated", F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule")
    decided = (words.join(index, "word").where("rlike(concat(host, path), pattern)")
               .groupBy("host", "path").agg(F.max(order).alias("best")))
    return (parts.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", F.when(F.col("best.stated"), F.col("best.rule")).alias("rule"),
                    F.when(F.col("best.blocks"), "block").otherwise("allow").alias("verdict"),
                    F.when(~F.col("best.stated"), F.col("best.rule")).alias("pattern")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to read each page, judged by its address."""
    return judge_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark))
