"""Read the corpus tables in a data directory.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality (1 good, 0 bad), for a subset of the documents
``benchmark``   item_id, text
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))
