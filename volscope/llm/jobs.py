"""The operators of this package applied to the tables of a warehouse folder.

Each job takes a session and the folder that holds `documents.parquet` and
`labels.parquet`, works on the whole table and returns one row per document
unless it says otherwise. Tokenizer files are looked up in `tokenizers`, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volscope.llm import packing, token_files
from volscope.llm.centroids import cluster_vectors
from volscope.llm.exact_copies import exact_copies
from volscope.llm.mixing import mix_sources
from volscope.llm.near_copies import near_copies
from volscope.llm.quality_model import fit, score_quality
from volscope.llm.quality_rules import judge_quality
from volscope.llm.repeats import cut_repeats
from volscope.llm.secrets import secret_spans
from volscope.llm.store import new_folder, stored
from volscope.llm.token_totals import TokenTotals, count_tokens
from volscope.llm.word_pieces import encode_and_decode, piece_table

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_ID = 1
#: So many labels are sent to where the texts are; more take a shuffle.
LABELS = 2_000_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled(docs: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """`docs` joined with all `labels`. Up to LABELS of them are sent to where the
    texts are, which then stay there. Texts and labels meet in a shuffle if there are
    more, and what it gives is stored, since learning reads it several times."""
    if labels.count() <= LABELS:
        return docs.join(F.broadcast(labels), "doc_id", how)
    return stored(docs.join(labels.hint("merge"), "doc_id", how), "labelled-texts")


def trusted_texts(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """The texts of all documents that were labelled as good."""
    good = table(spark, base_dir, "labels").where("quality = 1").select("doc_id")
    return labelled(docs.select("doc_id", "text"), good, "left_semi")


def pack_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    docs = table(spark, base_dir, "documents")
    return packing.packed(packing.pieces(docs, tokenizer(WORD_BPE, tokenizers), END_ID))


def token_totals(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer."""
    totals = TokenTotals(spark, new_folder(spark, "token-totals"))
    totals.apply(0, count_tokens(table(spark, base_dir, "documents"), tokenizer(WORD_BPE, tokenizers), WORD_BPE))
    return totals.totals()


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each text is left without passages found elsewhere too."""
    cut = cut_repeats(table(spark, base_dir, "documents"), keep_first=False)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of likely credentials in each text, counted and listed."""
    found = secret_spans(table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned quality score of each text. A third of the documents, by a
    checksum of their id, is held out from learning."""
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, base_dir, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    scored = score_quality(docs, fit(labelled(docs.select("doc_id", "text"), labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def store_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all token ids to compressed files; what reading them back gives."""
    path = new_folder(spark, "token-files")
    token_files.write_tokens(table(spark, base_dir, "documents"), path, tokenizer(WORD_BPE, tokenizers), END_ID)
    return token_files.read_tokens(spark, path)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 80 % of their four-word shingles."""
    return near_copies(table(spark, base_dir, "documents"), n=4)


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of `embeddings`."""
    return cluster_vectors(table(spark, base_dir, "embeddings"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    return mix_sources(table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted defects of each text and whether it is kept."""
    docs = table(spark, base_dir, "documents")
    return judge_quality(docs, trusted_texts(spark, base_dir, docs))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_copies(table(spark, base_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def piece_ids(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of each text, and a digest of the text that they
    decode to."""
    pieces = piece_table(spark, tokenizer(PIECE_BPE, tokenizers))
    coded = encode_and_decode(table(spark, base_dir, "documents"), pieces)
    return coded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))
