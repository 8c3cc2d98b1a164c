"""Read per-file schemas from Parquet footers. Spark only samples one file or merges all schemas."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from wardmart.sources.files import Folder

# Footer reads are I/O-bound.
MAX_FOOTER_READERS = 32


def group_files_by_schema(folder: Folder, table_name: str) -> list[list[str]]:
    """Return the data files of ``table_name``, grouped by their footer schema."""
    spark = folder.spark
    files = sorted(
        map(
            unquote,
            spark.read.schema("unused int")
            .parquet(folder.locate(table_name))
            .inputFiles(),
        )
    )
    apache = spark._jvm.org.apache
    hadoop_conf = folder.file_system.getConf()
    path_class = apache.hadoop.fs.Path
    parquet = apache.parquet.hadoop
    to_input_file = parquet.util.HadoopInputFile.fromPath
    open_reader = parquet.ParquetFileReader.open

    def read_schema(file: str) -> str:
        reader = open_reader(to_input_file(path_class(file), hadoop_conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(MAX_FOOTER_READERS) as pool:
        for file, schema in zip(files, pool.map(read_schema, files)):
            files_by_schema[schema].append(file)
    return list(files_by_schema.values())
