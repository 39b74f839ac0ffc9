"""Writer that exports each row of a DataFrame as a separate file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.paths import escape_path
from trendstar.storage import HadoopPath


def unpack_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each (path, body) row to `<output_dir>/<path>` as UTF-8, applying `escape_path`.

    Spark's writers generate their own file names, so tasks write through PyArrow's filesystem
    API instead. Writes are idempotent: a retried task overwrites the same files.
    """
    output_uri = HadoopPath(files_df.sparkSession, output_dir).arrow_uri

    def write_batches(batches):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            for path, body in zip(batch["path"].to_pylist(), batch["body"]):
                file_path = f"{root}/{path}"
                file_system.create_dir(file_path.rpartition("/")[0])
                with file_system.open_output_stream(
                    file_path, compression=None
                ) as stream:
                    stream.write(body.as_py().encode())
        yield from ()

    traversal_error = F.raise_error(
        F.concat("path", F.lit(" leads out of the folder it is unpacked into"))
    )
    has_path_traversal = F.array_contains(F.split("path", "/"), "..")
    safe_path = F.when(has_path_traversal, traversal_error).otherwise(
        escape_path(F.col("path"))
    )
    write_df = files_df.select(safe_path.alias("path"), "body").mapInArrow(
        write_batches, "path string"
    )
    write_df.write.format("noop").mode("append").save()
