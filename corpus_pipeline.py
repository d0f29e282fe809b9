"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is ``(name, function)``. The function takes the session, the documents
that the stage before kept, and the folder of the corpus tables. ``run`` writes
every stage's result to the shared folder and reads it back, so a failure never
repeats finished stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_pairs, language, mixing, near_duplicates, pseudonyms
from ledgerspark.llm.tables import read_table
from ledgerspark.session import shared_dir


# An example; a corpus that leaves the house needs a key of its own, kept secret.
PSEUDONYM_KEY = "example key"
# Texts whose n-grams match no learned language better than this are in none of them.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that label the corpus.

    Texts without a letter, null ones included, and texts unlike every language
    go. A missing ``lang`` is filled in; a given one is left as it is. When no
    row has a ``lang``, nothing can be told apart and all documents stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    # Whole rows are carried in one column, so the prediction takes no name from them.
    found = docs.select(F.struct(*docs.columns).alias("row"), language.prediction(F.col("text"), profiles).alias("found"))
    known = found.filter((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return known.select("row.*", F.col("found.lang_pred").alias("_found")).withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay. Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates.near_duplicates(docs)
    kept = found.filter("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.filter(F.col("doc_id").isNull()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymize(docs, PSEUDONYM_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, decoded_sha256)``: each text's token ids, and a digest of what they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    decoded = byte_pairs.encode(docs, ranks, decoded=True)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents; returns the last stage's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
