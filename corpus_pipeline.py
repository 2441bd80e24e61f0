"""Clean a raw corpus and order it into a training sequence.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage's output is checkpointed as Parquet in the shared folder and read by the next stage, so
losing an executor recomputes at most part of one stage. Each checkpoint is deleted once the next
one is written, so no more than two copies of the corpus are stored at a time.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stakewatch.llm import stages
from stakewatch.llm.tables import read_documents
from stakewatch.operators.lineage import materialize_in
from stakewatch.session import build_session
from stakewatch.sources import files

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("secrets", stages.redact_secrets),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus folder."""
    documents = read_documents(spark, sf_dir)
    previous_checkpoint_dir = None
    for _, stage in STAGES[:-1]:
        checkpoint_dir = files.create_scratch_folder(spark)
        documents = materialize_in(stage(spark, documents, sf_dir), checkpoint_dir)
        if previous_checkpoint_dir:
            files.remove_owned_folder(spark, previous_checkpoint_dir)
        previous_checkpoint_dir = checkpoint_dir
    _, final_stage = STAGES[-1]
    return final_stage(spark, documents, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and order it for training."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the training sequence")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
