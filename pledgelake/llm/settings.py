"""Production settings and input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from pledgelake.llm.mixing import Domain, Recipe
from pledgelake.llm.simhash import SimHash

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
DEDUP_KEEP = "largest"
SIMHASH = SimHash(shingle_words=4, radius=4)
RECIPE = Recipe(
    domains={
        "web": Domain(0.5, sources={"src0": 3}, languages={"en": 4}),
        "books": Domain(
            0.3,
            sources={"src1": 3, "src2": 2, "src3": 1, "src4": 1, "src5": 1},
            languages={"en": 2},
        ),
        "news": Domain(
            0.2,
            sources={"src6": 2, "src7": 1, "src8": 1, "src9": 1},
            languages={"en": 3},
        ),
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from ``<data_dir>/<name>.parquet`` (a file or directory)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
