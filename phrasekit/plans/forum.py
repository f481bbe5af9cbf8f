"""Forum posts in several languages: which language a post is in, and what it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import letters_only, plain_text
from ..operators.language import detect_languages
from ..operators.word_vectors import learn_word_vectors, saved_encoder
from ..session import materialized, new_work_path
from ..sources.tables import read_table
from .embed import encode_phrases


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts (post_id, lang, text), the text as plain words without links."""
    posts = read_table(spark, data_dir, "forum_posts").select("post_id", "lang", plain_text(F.col("text")).alias("plain"))
    return materialized(posts.select("post_id", "lang", letters_only(F.col("plain")).alias("text")), "posts")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every forum post by its text, and ``filled_lang``: as given by the author, else as detected.

    Links, digits and signs play no part, so posts without any letter have no detected language.
    """
    return detect_languages(_words(spark, data_dir)).select("post_id", "lang", "detected", F.coalesce("lang", "detected").alias("filled_lang"))


def meaning_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forum post with text as a vector, by an encoder learned from these posts: ``(post_id, embedding)``.

    The encoder is saved to the shared work folder and read back, as for later texts; so are the vectors.
    """
    posts = _words(spark, data_dir).where("text is not null")
    path = new_work_path(spark, "text-encoder")
    learn_word_vectors(posts).write.parquet(path)
    found = encode_phrases(posts.select("post_id", "text"), saved_encoder(spark, path), text_col="text")
    return materialized(found.select("post_id", "embedding"), "post_vectors")
