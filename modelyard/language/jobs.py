"""Sentiment jobs over the ``phrase_lines``, ``documents`` and ``model_weights`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.evaluation import classification
from modelyard.functions.arrays import (
    argmax,
    cross_entropy,
    index_to_name,
    name_to_index,
    softmax,
)
from modelyard.language import classifier, phrases, sentiment
from modelyard.language.wordpiece import Vocabulary, encode_documents
from modelyard.operators.scoring import LinearModel, Model
from modelyard.plans.staging import resolve_output_folder, stage
from modelyard.sources.exports import write_delimited, write_json, write_parquet
from modelyard.sources.files import read_lines
from modelyard.sources.tables import read_table
from modelyard.sources.versioned import VersionedTable


def _read_phrase_lines(spark: SparkSession, data: str, folder: str) -> DataFrame:
    return read_table(spark, data, "phrase_lines").filter(
        F.col("path").startswith(f"{folder}/")
    )


def _examples(spark: SparkSession, data: str, files: str | None = None) -> DataFrame:
    return phrases.parse_examples(
        _read_phrase_lines(spark, data, "labelled")
        if files is None
        else read_lines(spark, files)
    )


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents", wide=True).select("doc_id", "text")


def _vocabulary(spark: SparkSession, data: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, data, "model_weights"), "sentiment")


def phrase_bank_split(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    files: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split raw ``sentence.@label`` files into training, validation and test files under ``sets``.

    Ambiguous lines are written to ``rejected``. Set ``files`` to read an ISO-8859-1 file or folder instead of the table.
    """
    output_dir = resolve_output_folder(spark, output, "phrase_bank")
    lines_df = (
        _read_phrase_lines(spark, data, "bank")
        if files is None
        else read_lines(spark, files, encoding="ISO-8859-1")
    )
    sentences_df = phrases.split_phrase_bank(lines_df, seed)
    phrases.write_bank_split(sentences_df, f"{output_dir}/sets")
    write_json(phrases.find_rejected_bank_lines(lines_df), f"{output_dir}/rejected")
    return sentences_df


def labelled_examples(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Parse tab-separated examples, drop malformed lines, assign GUIDs and write the result to ``cleaned``.

    Set ``files`` to read a file or folder instead of the table.
    """
    examples_df = phrases.with_guids(_examples(spark, data, files))
    phrases.write_cleaned_examples(
        examples_df,
        f"{resolve_output_folder(spark, output, 'labelled_examples')}/cleaned",
    )
    return examples_df.select(
        "path", "line_no", "phase", "guid", "text", "label", "agree"
    )


def sentiment_features(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Convert examples to fixed-length model inputs and write them to ``features``, partitioned by phase.

    Examples whose label is not a known sentiment are written to ``unknown_labels``.
    """
    output_dir = resolve_output_folder(spark, output, "sentiment_features")
    examples_df = phrases.with_guids(_examples(spark, data))
    write_json(
        sentiment.find_unknown_labels(examples_df), f"{output_dir}/unknown_labels"
    )
    features_df = sentiment.build_model_inputs(examples_df, _vocabulary(spark, data))
    features_path = write_parquet(
        features_df, f"{output_dir}/features", folders=["phase"]
    )
    return spark.read.schema(features_df.schema).parquet(features_path).drop("phase")


def wordpiece_encode(spark: SparkSession, data: str) -> DataFrame:
    """Encode whole documents as WordPiece token IDs and report out-of-vocabulary counts for each document."""
    return encode_documents(_read_documents(spark, data), _vocabulary(spark, data))


def sentiment_class_weights(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute inverse-frequency class weights per training file, and write absent classes to ``missing_classes``."""
    weights_df = stage(
        phrases.compute_class_weights(
            _examples(spark, data).filter(F.col("phase") == "train")
        )
    )
    missing_df = weights_df.filter(F.col("examples") == 0).select("path", "label")
    write_json(
        missing_df,
        f"{resolve_output_folder(spark, output, 'class_weights')}/missing_classes",
    )
    return weights_df


def training_batch_order(
    spark: SparkSession, data: str, batch_size: int = phrases.BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Assign examples to batches, shuffled for training. Pass the epoch as ``seed`` to reshuffle each epoch."""
    return phrases.assign_batches(_examples(spark, data), batch_size, seed)


def sentence_sentiment(
    spark: SparkSession, data: str, model: Model | None = None, csv: str | None = None
) -> DataFrame:
    """Score the sentiment of each sentence in each document. If ``csv`` is set, also write the scores to that path."""
    scorer = sentiment.SentenceScorer.from_table(
        read_table(spark, data, "model_weights"), model
    )
    scores_df = sentiment.score_sentences(_read_documents(spark, data), scorer)
    if csv is not None:
        scores_df = stage(scores_df)
        write_delimited(
            scores_df.withColumn("probabilities", F.to_json("probabilities")), csv
        )
    return scores_df


def sentiment_model_evaluation(
    spark: SparkSession, data: str, model: Model | None = None
) -> DataFrame:
    """Evaluate a sentiment model on the validation files, reporting precision, recall and F1 per file and class."""
    scorer = sentiment.SentenceScorer.from_table(
        read_table(spark, data, "model_weights"), model
    )
    validation_df = _examples(spark, data).filter(
        (F.col("phase") == "eval") & F.col("label").isin(*phrases.SENTIMENTS)
    )
    label = name_to_index(F.col("label"), phrases.SENTIMENTS).alias("label")
    scored_df = scorer.with_logits(
        validation_df.select("path", label, F.col("text").alias("sentence"))
    )
    return classification.compute_class_metrics(
        scored_df.withColumn("guess", argmax(F.col("logits"))),
        phrases.SENTIMENTS,
        ["path"],
    )


def sentiment_classifier_train(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train a class-weighted sentiment model, save it to ``model`` and score the validation files with it.

    The validation loss is written to the ``validation`` table.
    """
    output_dir = resolve_output_folder(spark, output, "sentiment_classifier")
    examples_df = stage(classifier.with_word_features(_examples(spark, data)))
    model_table = VersionedTable(spark, f"{output_dir}/model")
    version = classifier.train(examples_df.filter(F.col("phase") == "train")).save(
        model_table, "hashed_sentiment"
    )
    model = LinearModel.load(model_table, "hashed_sentiment", version)

    logits, label = F.col("logits"), F.col("label")
    scored_df = stage(
        classifier.with_logits(examples_df.filter(F.col("phase") == "eval"), model)
    )
    VersionedTable(spark, f"{output_dir}/validation").overwrite(
        scored_df.agg(F.avg(cross_entropy(logits, label)).alias("loss"))
    )
    return scored_df.select(
        "path",
        "line_no",
        index_to_name(label, phrases.SENTIMENTS).alias("label"),
        softmax(logits).alias("probabilities"),
        index_to_name(argmax(logits), phrases.SENTIMENTS).alias("prediction"),
    )
