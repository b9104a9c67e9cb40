"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each of the samples
of a fingerprint picks one word and a level of its weight, by gamma-distributed
numbers that depend on the word and the sample only. Two texts agree on a sample
with a probability equal to the generalised Jaccard similarity of their word
counts: the sum of the smaller counts divided by the sum of the larger ones.

All of it is DataFrame functions. Texts stay where their id puts them: their
words are counted and sampled in the partition that the text is in.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table
from fleetlake.storage import checkpointed

#: A likeness has a standard error of at most 0.045 with this many.
SAMPLES = 128
#: Samples that are drawn together. Spark's code for all at once would be too long to be compiled well.
BLOCK = 16
#: Bits of a hash that make one uniform number.
BITS = 12


def logarithms(spark: SparkSession) -> Column:
    """-log of the uniform numbers that ``BITS`` bits can make, as one array that Spark computes once per job."""
    uniform = (F.col("id") + 0.5) * 2.0 ** -BITS
    pairs = F.sort_array(F.collect_list(F.struct("id", (-F.log(uniform)).alias("log"))))
    return spark.range(2 ** BITS).agg(pairs.alias("pairs")).select("pairs.log").scalar()


def candidates(word: Column, log_counts: list[Column], number: Column, logs: Column) -> list[Column]:
    """One candidate of a word for a sample, per count; the smallest over a text's words is the sample.

    With r and c from Gamma(2, 1) and b uniform, all functions of the word and
    the sample, the word's level is t = floor(log(count) / r + b) and its rank
    c / exp(r * (t - b + 1)). The rank's logarithm fills the high bits of the
    result, a hash of the word and its level the lowest 16. All counts of a word
    share r, c and b, and ``logs`` (see ``logarithms``) gives r and c.
    """
    random = F.xxhash64(word, number)

    def bits(i: int) -> Column:
        return F.shiftrightunsigned(random, i * BITS).bitwiseAND(2 ** BITS - 1)

    r = F.get(logs, bits(0)) + F.get(logs, bits(1))
    log_c = F.log(F.get(logs, bits(2)) + F.get(logs, bits(3)))
    b = (bits(4) + 0.5) * 2.0 ** -BITS
    levels = [F.floor(log_count / r + b) for log_count in log_counts]
    # Most words occur once and have level 0; for them the checked arithmetic is left out.
    hashes = [F.when(level == 0, random).otherwise(random.bitwiseAND(0xFFFF) + level * 40503) for level in levels]
    return [F.shiftleft(F.floor((log_c + r * (b - level - 1)) * 2.0 ** 40), 16).bitwiseOR(low.bitwiseAND(0xFFFF))
            for level, low in zip(levels, hashes)]


def sampled(counts: DataFrame, keys: list[str], forms: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the samples of each form of a text, under the form's name.

    ``counts`` has ``keys``, ``word`` (a hash) and how often each form has the
    word, 0 if it doesn't.
    """
    blocks = F.explode(F.sequence(F.lit(0), F.lit(samples - 1), F.lit(BLOCK)))
    log_counts = [F.log(form).alias(form) for form in forms]  # null for words that the form doesn't have
    drawn = (counts.select(*keys, "word", *log_counts, blocks.alias("first"))
             .withColumn("logs", logarithms(counts.sparkSession)))
    smallest = [F.min(candidate).alias(f"{form}{k}") for k in range(BLOCK) for form, candidate in zip(forms, candidates(
        F.col("word"), [F.col(form) for form in forms], F.col("first") + k, F.col("logs")))]
    block = [F.array(*[F.col(f"{form}{k}").bitwiseAND(0xFFFF).cast("int") for k in range(BLOCK)]).alias(form)
             for form in forms]
    return (drawn.groupBy(*keys, "first").agg(*smallest)
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("first", *block))).alias("blocks"))
            .select(*keys, *[F.slice(F.flatten(f"blocks.{form}"), 1, samples).alias(form) for form in forms]))


def words(text: Column) -> Column:
    """Lower-cased words, parted by ASCII white space; one at an end parts off an empty word."""
    return F.split(F.lower(text), r"[ \t-\r]+")


def fingerprint(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples`` (array of 16-bit numbers) for each row of ``keys`` and ``text``.

    Words are lower-cased and parted by ASCII white space; white space at an
    end, like a text without words, counts as an empty word. Null counts as the
    empty text, and rows with the same keys as one text. Of frames partitioned
    by one of the keys, nothing is shuffled.
    """
    word = F.explode(words(F.coalesce("text", F.lit(""))))
    counts = (texts.select(*keys, word.alias("word")).select(*keys, F.xxhash64("word").alias("word"))
              .groupBy(*keys, "word").agg(F.count("*").alias("samples")))
    return sampled(counts, keys, ["samples"], samples)


def likeness(a: Column, b: Column) -> Column:
    """Share of samples that two fingerprints agree on."""
    return F.size(F.filter(F.zip_with(a, b, Column.__eq__), lambda same: same)) / F.size(a)


def as_text(samples: Column) -> Column:
    """A fingerprint as four hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 4, "0")), "")


def with_next_id(ids: DataFrame) -> DataFrame:
    """``ids`` with ``next_id``: the next larger ``doc_id``, and the smallest after the largest.

    Ranges of ids are ordered side by side; only the first id of each range
    is needed to close the gaps between them.
    """
    ranged = checkpointed(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    parts = Window.orderBy("part")  # one row per partition
    after = firsts.select("part", F.coalesce(
        F.lead("first_id").over(parts), F.min("first_id").over(Window.partitionBy())).alias("after_id"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ranged.withColumn("following", following).join(after, "part")
            .withColumn("next_id", F.coalesce("following", "after_id")).drop("part", "following", "after_id"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited form of it, and how alike they are.

    In the edited form, the last quarter of the text (in code points, rounded
    down) is replaced by the beginning of the next document's text. Null counts
    as empty; ids are taken to be unique; columns but ``doc_id`` and ``text``
    are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    follows = stored(with_next_id(texts.select("doc_id", size.cast("long").alias("n_chars"))), "next-ids")
    replaced = F.floor(F.col("n_chars") / 4).cast("int")
    # All joins below read the same shuffle of the texts by their id.
    begins = (texts.join(follows.withColumnRenamed("doc_id", "this_id"), F.col("doc_id") == F.col("next_id"))
              .select(F.col("this_id").alias("doc_id"), F.left("text", replaced).alias("begin"), replaced.alias("n")))
    edited = texts.join(begins, "doc_id").select(
        "doc_id", "text", F.concat(F.left("text", size - F.col("n")), "begin").alias("edited_text"))
    both = edited.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"),
        F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text")))).alias("t")).select("doc_id", "t.*")
    counts = (both.select("doc_id", "edited", F.explode(words(F.col("text"))).alias("word"))
              .groupBy("doc_id", F.xxhash64("word").alias("word"))
              .agg(F.count_if(~F.col("edited")).alias("samples"), F.count_if("edited").alias("edited_samples")))
    # A repeated id gives each combination of its rows, as joins by it do.
    hashes = edited.select("doc_id", F.sha2("edited_text", 256).alias("edited_sha256")).withColumn(
        "copies", F.count("*").over(Window.partitionBy("doc_id")).cast("int"))
    nexts = follows.groupBy("doc_id").agg(F.collect_list(F.struct("next_id", "n_chars")).alias("nexts"))
    # With the next id stored beside them, fingerprints are shuffled only to meet those of the next documents.
    prints = sampled(counts, ["doc_id"], ["samples", "edited_samples"]).join(hashes, "doc_id").join(nexts, "doc_id")
    prints = stored(prints.withColumn("nexts", F.flatten(F.array_repeat("nexts", F.col("copies")))).drop("copies"),
                    "fingerprints")
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples"))
    return prints.select("*", F.inline("nexts")).join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"))


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of its edited form, with their likeness."""
    return compare_with_edited(read_table(spark, folder, "documents"))


EDITED_DOCUMENTS_SQL = """
with texts as (select doc_id, coalesce(text, '') as text from documents),
following as (
  select doc_id, text, length(text) // 4 as n,
    coalesce(lead(text) over (order by doc_id), first_value(text) over (order by doc_id)) as next_text
  from texts)
select doc_id, length(text) as n_chars,
  sha256(text[1:length(text) - n] || next_text[1:n]) as edited_sha256
from following
"""
