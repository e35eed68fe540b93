"""Audit a cache folder against the manifest."""

import logging

from pyspark.sql import DataFrame

from speechprep.operators.cache import audit, summarize_audit
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import checkpoint
from speechprep.sources.listing import list_files

log = logging.getLogger(__name__)


def audit_cache(manifest: DataFrame, cache: Folder) -> DataFrame:
    """Return the cached audio file name for each manifest row, and log a summary of the cache."""
    files = checkpoint(list_files(manifest.sparkSession, cache))
    audited = checkpoint(audit(manifest, files))
    summary = summarize_audit(audited, files).first()
    if summary.n_wav:
        log.info(
            "the cache holds %d .wav files, such as %r",
            summary.n_wav,
            summary.example_file,
        )
    else:
        log.warning("the cache holds no .wav file")
    log.info(
        "rows: %d match, %d variant, %d missing",
        summary.n_match,
        summary.n_variant,
        summary.n_missing,
    )
    return audited
