"""The jobs of this package over stored tables, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``labels``, ``benchmark`` and ``conversations`` as
``<name>.parquet``. The operators themselves are in the other modules.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import alignment, chat, contamination, hosts, language, main_text, mixing, near_duplicates, pseudonyms, ranking, sharding, sketches, vectors
from paystream.session import materialize
from paystream.sources import read_table

SHARDS = 40
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: The setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.paystream.pseudonymKey"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by checksum of the id, that predictions can be measured on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    dictionaries = language.learn_dictionaries(docs.where(~F.col("held_out")))
    return language.identify_language(docs, dictionaries).select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot in a uniform shuffle; shards differ by one row at most."""
    body = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce(body, F.lit("").cast("binary"))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shuffle_into_shards(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's record of toxic or poor pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    bad = F.max(F.greatest("toxic", 1 - F.col("quality")).cast("int")).alias("bad")
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(bad)
    outcomes = pages.join(labels, "page_id", "left").select(hosts.url_host(F.col("url")).alias("host"), "bad")
    columns = ["page_id", "host", "path", "rule", "verdict", "labelled", "bad_rate", "bad_rate_low"]
    return hosts.judge_urls(pages, outcomes, URL_RULES).select(*columns)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data, and the number of values replaced.

    Without a key in the session's settings, each run draws one of its own: documents are then linked within the run only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of how many items."""
    found = contamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    named = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", named, (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, repeats counted."""
    ready = mixing.queued(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    ready = materialize(ready.drop("text"), "queues")
    mixed = mixing.cut_queues(ready, materialize(mixing.queue_cuts(ready), "cuts"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formatted conversations as counts and digests of what can be read back from them.

    Digests show that turns, and the texts a model learns, survive formatting: two tables agree on them
    if they hold the same turns, whatever the template.
    """

    fields = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]

    @F.arrow_udf("struct<n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint>")
    def read_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        write = chat.renderer()
        for batch in batches:
            out = []
            for gathered in batch:
                text, learned = write(turns=gathered.as_py())
                turns = chat.read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                loss = "".join(chat.unescape(text[start:end]) for start, end in learned)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
                out.append(dict(zip(dict(fields), (len(turns), digests[0], len(loss), digests[1], len(text)))))
            yield pa.array(out, pa.struct(fields))

    once = read_back.asNondeterministic()  # else each field read from the result may render again
    return chat.gather_turns(rows).select("conv_id", once("turns").alias("r")).select("conv_id", "r.*")


def text_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and of its ``edited`` form, and the share of the text that the edited form
    and the ``next`` text still have, by fingerprint. Other columns stay."""
    found = texts.withColumn("_found", sketches.compared(F.col("text"), F.col("edited"), F.col("next")))
    edited, following = F.get("_found.others", F.lit(0)), F.get("_found.others", F.lit(1))
    return found.withColumns({
        "fingerprint": F.col("_found.fingerprint"), "edited_fingerprint": edited.getField("fingerprint"),
        "near_edited": edited.getField("near"), "near_next": following.getField("near"),
    }).drop("_found")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group of them and whether it is the one to keep."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in each document, with a digest of the groups."""
    aligned = alignment.align_chunks(read_table(spark, data_dir, "documents"), alignment.Tokenizers.read(spark))
    named = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups", named)).withColumnRenamed("groups", "groups_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
