"""Quality rules for documents, with frequent lines found across the whole corpus.

Two kinds of rules decide: fixed rules on one text (too short, or largely made
of repeated word sequences), and the line frequency of the corpus: a line that
many distinct documents of one host carry is boilerplate, and a document that
consists mostly of such lines is rejected. All steps are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.columns import plainly_named
from ingestkit.session import ScratchTables, snapshot

SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A line is frequent when at least ``frequent_documents`` distinct documents
    of its host hold it, and at least ``frequent_share`` of them. Near copies of
    one text count as one document, so copying a good text does not condemn it.
    A document is depleted when frequent lines hold more than ``depleted_share``
    of its characters.
    """

    least_words: int = 20
    most_repeated_percent: int = 30
    window_words: int = 8
    frequent_documents: int = 3
    frequent_share: float = 0.02
    depleted_share: float = 0.6


def _joined(hashes: str, step: int) -> Column:
    """Hash of each run joined with the run ``step`` places later; null past the end."""
    a = F.col(hashes)
    return F.zip_with(a, F.slice(a, step + 1, F.greatest(F.size(a) - step, F.lit(0))),
                      lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y)))


def _normal(line: Column) -> Column:
    """Lower case, outer blanks removed, other blanks alike."""
    return F.regexp_replace(F.lower(F.trim(line)), r"\s+", " ")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_normal(line))


def _line_hashes(text: Column) -> Column:
    """Hash, length and place of each normalised line that isn't empty."""
    lines = F.filter(F.transform(F.split(text, "\n"), _normal), lambda x: x != "")
    return F.transform(lines, lambda x, i: F.struct(
        F.xxhash64(x).alias("line"), F.length(x).alias("chars"), i.alias("at")))


def text_measures(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Adds the column ``measures``: words, characters, symbols, repeated lines and repeated words of each text.

    ``window_words`` must be 8. A null text has no words and no lines. Columns
    named ``_words``, ``_lines``, ``_runs`` or ``measures`` are replaced.
    """
    if rules.window_words != 8:
        raise ValueError("repeated words are measured over windows of 8 words")
    t = F.coalesce(F.col(text), F.lit(""))
    out = (docs
           .withColumn("_words", F.filter(F.split(t, SPACES), lambda w: w != ""))
           .withColumn("_lines", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
           .withColumn("measures", F.struct(
               F.size("_words").cast("long").alias("n_words"),
               F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
               (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
               (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")))
           .withColumn("_runs", F.transform("_words", lambda w: F.xxhash64(w))))
    for step in (1, 2, 4):
        out = out.withColumn("_runs", _joined("_runs", step))
    # Only texts with a repeated window go on; positions of those windows then give the words they cover.
    runs = F.col("_runs")
    return (out.withColumn("_runs", F.filter(runs, lambda x: x.isNotNull()))
            .withColumn("_runs", F.when(F.size(F.array_distinct(runs)) < F.size(runs), runs)
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn("_runs", F.array_sort(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
            .withColumn("_runs", F.zip_with(runs, F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
                                            lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"]))))
            .withColumn("_runs", F.array_sort(F.array_distinct(F.flatten(F.filter(runs, lambda x: x.isNotNull())))))
            .withColumn("measures", F.col("measures").withField("n_repeat_words", F.aggregate(
                runs, F.struct(F.lit(-8).alias("last"), F.lit(0).cast("long").alias("n")),
                lambda acc, at: F.struct(at.alias("last"),
                                         (acc["n"] + F.least(F.lit(8), at - acc["last"])).alias("n")),
                lambda acc: acc["n"])))
            .drop("_words", "_lines", "_runs"))


def _with_line_keys(lines: DataFrame) -> DataFrame:
    """Replaces the normalised ``text`` of each line by its hash ``line`` and by ``keys``.

    These are up to four hashes of four words in a row, the two smallest and the two largest ones.
    Lines that differ in a few words mostly have one in common, unrelated ones hardly ever.
    """
    out = lines.select("host", "doc", F.xxhash64("text").alias("line"), F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("runs"))
    for step in (1, 2):
        out = out.withColumn("runs", _joined("runs", step))
    out = out.withColumn("runs", F.sort_array(F.filter("runs", lambda x: x.isNotNull())))
    outermost = F.concat(F.slice("runs", 1, 2), F.slice("runs", F.greatest(F.size("runs") - 1, F.lit(1)), 2))
    return out.select("host", "doc", "line", F.array_distinct(outermost).alias("keys"))


def frequent_lines(docs: DataFrame, text: str = "text", host: str = "source",
                   rules: QualityRules = QualityRules()) -> DataFrame:
    """Frequent lines of each host: (host, line), where ``line`` is the hash of the normalised line.

    Documents with a shared line are told apart by what is left of them without shared lines and without
    near copies of these. Pages with one long notice leave their own texts and count each; copies
    and near copies of a text leave nothing, and count as one document. Counts cover all documents; a
    null host is a host of its own.
    """
    tables = ScratchTables(docs.sparkSession, "frequent-lines")
    lines = F.filter(F.transform(F.split(text, "\n"), _normal), lambda x: x != "")
    # From here on only hashes move between tasks, never texts.
    held = tables.store(_with_line_keys(docs.select(
        F.xxhash64(host).alias("host"), F.xxhash64(text).alias("doc"), F.explode(F.array_distinct(lines)).alias("text"))))
    common = tables.store(held.groupBy("host", "line").agg(F.count_distinct("doc").alias("n"))
                          .where(F.col("n") >= rules.frequent_documents).select("host", "line"))
    shared = tables.store(held.select("host", "doc", "line").join(common, ["host", "line"]).distinct())
    holders = tables.store(shared.select("host", "doc").distinct())
    # The holders grow with the corpus, so they are never broadcast.
    parts = tables.store(held.join(holders.hint("merge"), ["host", "doc"]))
    own = parts.join(common, ["host", "line"], "left_anti")
    known = parts.join(common, ["host", "line"], "left_semi").select("host", F.explode("keys").alias("key")).distinct()
    changed = own.select("host", "doc", "line", F.explode("keys").alias("key")).join(known, ["host", "key"], "left_semi").select("host", "doc", "line").distinct()
    left = own.select("host", "doc", "line").distinct().join(changed, ["host", "doc", "line"], "left_anti").groupBy("host", "doc").agg(F.bit_xor("line").alias("left"))
    told = tables.store(holders.join(left, ["host", "doc"], "left").withColumn("left", F.coalesce("left", F.lit(0))))

    totals = (held.select("host", "doc").distinct().groupBy("host").agg(F.count("*").alias("texts"))
              .join(told.groupBy("host").agg((F.count_distinct("left") - F.count("*")).alias("fewer")), "host")
              .select("host", (F.col("texts") + F.col("fewer")).alias("documents")))
    frequent = (shared.join(told, ["host", "doc"]).groupBy("host", "line").agg(F.count_distinct("left").alias("holders")).join(totals, "host")
                .where((F.col("holders") >= rules.frequent_documents) & (F.col("holders") >= F.col("documents") * rules.frequent_share)))
    names = docs.select(F.col(host).alias("name"), F.xxhash64(host).alias("host")).distinct()
    found = snapshot(frequent.select("host", "line").join(names, "host").select(F.col("name").alias("host"), "line"))
    tables.remove()
    return found


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents with one more column, ``quality``: their measures and the verdict.

    ``quality`` holds the measures of ``text_measures``, ``frequent`` (hashes
    of the text's frequent lines, null if none), ``frequent_chars`` (characters
    in all their places), ``base_failed`` (a fixed rule failed) and ``kept``. A null text
    fails the fixed rules; a null key or host is a value like any other; equal
    rows get equal verdicts; an empty table gives an empty result. A column
    that is already named ``quality`` is replaced.
    """
    given = docs.drop("quality").columns
    docs, (key, text, host) = plainly_named(docs.drop("quality"), key, text, host)
    common = frequent_lines(docs, text, host, rules)
    lines = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("doc"), F.col(host).alias("host"),
                        F.explode(_line_hashes(F.col(text))).alias("l"))
    # Equal rows are gathered together; a line counts once for each of its places in the text.
    hits = (lines.alias("l").join(common.alias("c"), F.col("l.host").eqNullSafe(F.col("c.host"))
                                  & (F.col("l.l.line") == F.col("c.line")))
            .groupBy(F.col("l.key").alias("_key"), F.col("l.doc").alias("_doc"))
            .agg(F.collect_set("l.l").alias("_hit")))
    measured = text_measures(docs, text, rules)
    m = F.col("measures")
    base = ((m["n_words"] < rules.least_words)
            | (100 * m["n_repeat_words"] > rules.most_repeated_percent * m["n_words"]))
    chars = F.coalesce(F.aggregate("_hit", F.lit(0).cast("long"), lambda n, x: n + x["chars"]), F.lit(0).cast("long"))
    return (measured.withColumn("_text_hash", F.xxhash64(text))
            .join(hits, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_doc")), "left")
            .withColumn("quality", F.struct(
                "measures.*", F.array_distinct("_hit.line").alias("frequent"), chars.alias("frequent_chars"),
                base.alias("base_failed"),
                (~base & (chars <= rules.depleted_share * m["word_chars"])).alias("kept")))
            .drop("measures", "_text_hash", "_key", "_doc", "_hit").toDF(*given, "quality"))


def without_frequent_lines(judged: DataFrame, text: str = "text") -> DataFrame:
    """Removes frequent lines from the texts of judged documents; other texts stay as they are."""
    lines = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("quality.frequent", _line_hash(x)))
    return judged.withColumn(text, F.when(F.col("quality.frequent").isNull(), F.col(text))
                             .otherwise(F.array_join(lines, "\n")))
