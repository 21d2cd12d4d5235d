"""Python worker setup for this package's Arrow UDFs."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from tokensieve.sources.folders import TemporaryFolder
from tokensieve.sources.scratch import get_shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set an Arrow batch byte limit unless the session already has one.

    Spark's default of 64 MB per batch suits narrow rows. Text processing holds several copies of each batch, all
    outside the executor heap. The setting does not affect results.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@lru_cache(maxsize=1)
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _ship_package(spark: SparkSession) -> None:
    name = f"{_PACKAGE_DIR.name}-modules.zip"
    # A package imported from an archive was distributed with --py-files, so the executors already have it.
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(name) for path in spark.sparkContext.listFiles
    ):
        return
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    folder.create_file(name, _build_package_archive())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
