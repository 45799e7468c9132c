"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage but the last preserves the columns of
``docs``, including any beyond ``doc_id`` and ``text``. Null or empty text passes every filter and
is packed as a single EOS token. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import os
import posixpath
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from liftgate.distributed.checkpoints import get_checkpoint_dir
from liftgate.functions.sql import with_columns
from liftgate.llm import (
    decontamination,
    jaccard,
    packing,
    queries,
    surrogates,
    toxicity,
)
from liftgate.llm.queries import read_corpus_table
from liftgate.session import build_session
from liftgate.sources.paths import escape_glob, glob_paths

# The CLI reads the surrogate secret key from this variable, falling back to the session config.
SURROGATE_KEY_ENV_VAR = "LIFTGATE_SURROGATE_KEY"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``.

    Rows are scored on their text alone, so duplicates are either all kept or all dropped.
    """
    return toxicity.remove_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Ties on id, including identical rows, resolve to a single row with the minimum text. Rows with
    a null id are always kept.
    """
    return jaccard.drop_near_duplicates(docs, ngram=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word span of a benchmark item, or an entire shorter item.

    Rows are checked on their text alone, so duplicates are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated(docs, benchmark, window=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, and update ``n_chars`` if present.

    Returns one row per input row. Duplicate rows get the same surrogates.
    """
    input_df = docs.selectExpr("struct(*) AS original", "doc_id", "text")
    replaced_df = surrogates.replace_personal_data(
        input_df, queries.get_surrogate_key(spark)
    )
    updated_struct = replaced_df["original"].withField("text", replaced_df["text"])
    if "n_chars" in docs.columns:
        replaced_df = with_columns(
            replaced_df, n_chars="IF(n_entities > 0, length(text), original.n_chars)"
        )
        updated_struct = updated_struct.withField("n_chars", replaced_df["n_chars"])
    return replaced_df.select(updated_struct.alias("changed")).select("changed.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and position them in 2048-token sequences.

    Duplicate rows are packed separately, and equal-length chunks are placed in id order.
    :func:`liftgate.llm.packing.assemble_sequences` turns the result into one row per sequence.
    """
    return queries.pack_document_sequences(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = posixpath.join(get_checkpoint_dir(spark), f"corpus-{uuid4().hex}")
    *_, final_df = run_stages(spark, sf_dir, output_dir).values()
    return final_df


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Write each stage's output under ``folder`` and return the outputs keyed by stage name.

    An interrupted run resumes after its last completed stage, so use a new directory for new
    input. Each attempt writes to its own subdirectory, and nothing is overwritten.
    """
    docs = read_corpus_table(spark, sf_dir)
    results = {}
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = posixpath.join(folder, name)
        completed_attempts = [
            attempt for attempt, _ in glob_paths(spark, stage_dir, "*/_SUCCESS")
        ]
        if is_resuming and completed_attempts:
            docs = spark.read.parquet(
                escape_glob(posixpath.join(stage_dir, max(completed_attempts)))
            )
        else:
            result_df = stage(spark, docs, sf_dir)
            path = posixpath.join(stage_dir, str(time.time_ns()))
            result_df.write.parquet(path)
            docs = spark.read.schema(result_df.schema).parquet(escape_glob(path))
            is_resuming = False
        results[name] = docs
    return results


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for the results; an unfinished run resumes"
    )
    args = parser.parse_args()
    spark = build_session()
    if key := os.environ.get(SURROGATE_KEY_ENV_VAR):
        spark.conf.set(queries.SURROGATE_KEY_SETTING, key)
    if not spark.conf.get(queries.SURROGATE_KEY_SETTING, None):
        parser.error(
            f"give a secret key in ${SURROGATE_KEY_ENV_VAR} or {queries.SURROGATE_KEY_SETTING}"
        )
    for name, df in run_stages(spark, args.data, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
