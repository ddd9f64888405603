"""Stream scoring of arriving prompts with a frozen cascade.

The vectorizer and model are fitted and joined once, before the stream
starts, and written as one frozen model-term table ``(term, idf, weights)``;
every micro-batch reads that table and never refits anything. Scoring a
prompt aggregates over its terms, so it runs as a batch job inside
``foreachBatch`` and needs no watermark.

Exactly-once output across restarts:

* progress lives in the query's ``checkpointLocation``; a restarted query
  resumes after the last committed batch;
* batch ``b`` overwrites its own folder ``results/batch=b``, so a batch that
  is replayed after a failure replaces, never doubles, its output;
* a prompt delivered again, in the same batch or any later one, is dropped by
  the stream's own state, which holds the ids seen so far and is looked up for
  the arriving prompts only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.functions.labels import SCORED_EMOTIONS
from emocascade.operators.features import Vectorizer, term_side
from emocascade.operators.scoring import ScoringSpec, label_map, logits, model_terms, probabilities, scores
from emocascade.plans.corpus import NEW_VERSION, hand_written_head, model_vectorizer, saved_model, scored
from emocascade.plans.scoring import cascade
from emocascade.sources.storage import new_work_dir
from emocascade.sources.tables import is_exit_prompt, read_table

PROMPT_SCHEMA = "prompt_id bigint, session_id bigint, text string, typed_at timestamp, received_at timestamp"


def prompt_stream(spark: SparkSession, tables_dir: str, name: str = "prompts") -> DataFrame:
    """Prompts as a file stream over ``<tables_dir>/<name>.parquet``: one file or a folder of files."""
    # A stream takes a single file only through a pattern; this one matches nothing but the name.
    path = f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"
    return spark.readStream.schema(PROMPT_SCHEMA).option("maxFilesPerTrigger", 64).parquet(path)


def frozen_model(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[Vectorizer, ScoringSpec, DataFrame, str]:
    """The model that scores all prompts of ``out_dir``, also after a restart.

    The first start copies the model's tables and fits its terms to the corpus; a marker
    follows once all is written. Later starts read what is there, whatever has changed since.
    Returns the folder of the copied tables last.
    """
    frozen = f"{out_dir}/frozen"
    try:
        spark.read.parquet(f"{frozen}/complete")
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        for name in ("model_weights", "model_heads", "head_weights"):
            read_table(spark, tables_dir, name).write.mode("overwrite").parquet(f"{frozen}/{name}.parquet")
        specs = [scored(saved_model(spark, frozen, NEW_VERSION))]
        model_terms(model_vectorizer(spark, tables_dir, specs), specs).write.mode("overwrite").parquet(f"{frozen}/terms")
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{frozen}/complete")
    terms = spark.read.parquet(f"{frozen}/terms")
    # Scoring with given terms needs only the vectorizer's way of making n-grams.
    vec = Vectorizer(idf=terms.select("term", "idf"), n_docs=0, ngram_mode="shifted")
    terms = term_side(terms, terms, len(terms.columns) - 1)
    return vec, scored(saved_model(spark, frozen, NEW_VERSION)), terms, frozen


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    score_batch: Callable[[DataFrame], DataFrame],
    out_dir: str,
) -> DataFrame:
    """Runs ``score_batch`` over every new prompt until the input is drained.

    Returns the results table read back. Calling it again with the same
    ``out_dir`` resumes from the checkpoint.
    """
    results = f"{out_dir}/results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        prompts = batch.where(~is_exit_prompt(F.col("text")))
        prompts = prompts.select("prompt_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        score_batch(prompts).write.mode("overwrite").parquet(f"{results}/batch={batch_id}")

    query = (
        stream.dropDuplicates(["prompt_id"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.option("basePath", results).parquet(results).drop("batch")


def stream_text_to_emoji(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best emoji and its percent for every arriving prompt, exactly once."""
    out_dir = out_dir or new_work_dir(spark, "stream-emoji")
    vec, spec, terms, frozen = frozen_model(spark, tables_dir, out_dir)
    head = hand_written_head(spark, frozen)

    def score(prompts: DataFrame) -> DataFrame:
        out = cascade(vec, prompts, spec, head, key="prompt_id", terms_table=terms)
        return out.select("prompt_id", "best", F.col("best_pct").alias("pct"))

    return run_stream(spark, prompt_stream(spark, tables_dir), score, out_dir)


def stream_emotion_maps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emotion name to score (3 decimals) for every arriving prompt, exactly once."""
    out_dir = out_dir or new_work_dir(spark, "stream-emotions")
    vec, spec, terms, _ = frozen_model(spark, tables_dir, out_dir)

    def score(prompts: DataFrame) -> DataFrame:
        z = logits(vec, prompts, [spec], key="prompt_id", terms_table=terms)
        s = F.transform(scores(probabilities(F.col(spec.name))), lambda v: F.bround(v, 3))
        return z.select("prompt_id", label_map(SCORED_EMOTIONS, s).alias("scores"))

    return run_stream(spark, prompt_stream(spark, tables_dir), score, out_dir)


def batch_text_to_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same result computed as one batch job over the whole prompts table."""
    from emocascade.sources.tables import distinct_prompts

    spec = scored(saved_model(spark, tables_dir, NEW_VERSION))
    vec = model_vectorizer(spark, tables_dir, [spec])
    prompts = distinct_prompts(read_table(spark, tables_dir, "prompts"))
    prompts = prompts.where(~is_exit_prompt(F.col("text")))
    out = cascade(vec, prompts, spec, hand_written_head(spark, tables_dir), key="prompt_id")
    return out.select("prompt_id", "best", F.col("best_pct").alias("pct"))
