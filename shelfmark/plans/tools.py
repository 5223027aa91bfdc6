"""Run the portal's validator, importer and remover across the cluster.

The tools are external programs that expect a study as a folder. Each version is staged as a folder
of symlinks to the stored file bodies, and one subprocess is started per version. Both steps are
distributed across the executors.
"""

import errno
import json
import os
import re
import signal
import subprocess
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.distributed.tasks import map_rows, spread, repartition_sorted_ranges
from shelfmark.functions.labels import IMPORT, REMOVAL, VALIDATION
from shelfmark.schemas import TOOL_RUNS
from shelfmark.sources.content import ContentStore
from shelfmark.sources.folders import inside, mounted_path, write_whole
from shelfmark.workspace import materialize, new_scratch_folder

_PATH_ERRNOS = (errno.EEXIST, errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
_PLACEHOLDER = re.compile(r"\{(folder|report|meta_file)\}")


class StagingResult(NamedTuple):
    """The staging ``root`` folder, and a ``problem`` message per version that failed to stage."""

    root: str
    problems: DataFrame


@dataclass(frozen=True)
class StudyTools:
    """The validator, importer and remover commands, as argument lists run without a shell.

    In any argument, ``{folder}`` expands to the staged version folder, ``{report}`` to a file the
    tool may write a report to, and ``{meta_file}`` to the study metadata file (remover only).

    Attributes:
        work_dir: A folder mounted on all executors. Defaults to one under the checkpoint folder.
        timeout_seconds: Time before a tool is killed and its run fails. No timeout by default.
        max_imports: Maximum concurrent importers or removers, to limit load on the portal database.
    """

    validator: Sequence[str]
    importer: Sequence[str]
    remover: Sequence[str]
    work_dir: str | None = None
    timeout_seconds: float | None = None
    max_imports: int | None = None

    def stage(self, manifest: DataFrame, content: ContentStore) -> StagingResult:
        """Build the manifest's version folders in a new staging directory.

        A missing file body leaves a dangling symlink for the tool to report.
        """
        if self.work_dir:
            staging_dir = f"{self.work_dir}/staged-{uuid.uuid4().hex}"
        else:
            staging_dir = new_scratch_folder(manifest.sparkSession, "staged")
        root = mounted_path(staging_dir)
        body_file = content.as_files(manifest, f"{staging_dir}/bodies")

        def create_symlink(row):
            try:
                path = inside(_version_folder(root, row), row["file_path"])
                _ensure_folder(os.path.dirname(path))
                if not os.path.islink(path):
                    os.symlink(row["body_file"], path)
            except (ValueError, OSError) as error:
                if isinstance(error, OSError) and error.errno not in _PATH_ERRNOS:
                    raise
                yield {
                    **row,
                    "problem": f"ERROR: {row['file_path']}: cannot be staged: {error}",
                }

        links = manifest.select(
            "study_version_id", "file_path", body_file.alias("body_file")
        )
        failed_links = map_rows(
            repartition_sorted_ranges(links, "study_version_id", "file_path"),
            create_symlink,
            "study_version_id long, problem string",
        )
        problems = failed_links.groupBy("study_version_id").agg(
            expr("min(problem) AS problem")
        )
        return StagingResult(root, materialize(problems))

    def run(self, kind: str, versions: DataFrame, staged: StagingResult) -> DataFrame:
        """Run one tool on each ``study_version_id``, and return exit codes, output and reports.

        For removals, ``versions`` must also have the metadata ``file_path``. Each completed run
        writes a result file, so a retried task doesn't run the tool again.
        """
        command = list(
            {VALIDATION: self.validator, IMPORT: self.importer, REMOVAL: self.remover}[
                kind
            ]
        )
        root, timeout = staged.root, self.timeout_seconds

        def run_once(row):
            result_path = Path(f"{root}/{kind}/{row['study_version_id']}.json")
            if not result_path.exists():
                _ensure_folder(result_path.parent)
                result = _run_tool(
                    command, _version_folder(root, row), row, result_path, timeout
                )
                result_json = json.dumps({**result, "time_added": int(time.time())})
                write_whole(
                    fs.LocalFileSystem(), str(result_path), [result_json.encode()]
                )
            yield {**row, "kind": kind, **json.loads(result_path.read_text())}

        jobs = versions.join(staged.problems, "study_version_id", "left")
        if self.max_imports and kind != VALIDATION:
            jobs = jobs.repartition(self.max_imports, "study_version_id")
        else:
            jobs = spread(jobs, "study_version_id")
        return materialize(map_rows(jobs, run_once, TOOL_RUNS.schema.toDDL()))


def _version_folder(root: str, row: dict) -> str:
    return f"{root}/versions/{row['study_version_id']}"


def _ensure_folder(folder: str | Path) -> None:
    """Create a folder only if missing, as mkdir always locks the parent, which all tasks share."""
    if not os.path.isdir(folder):
        os.makedirs(folder, exist_ok=True)


def _run_tool(
    command: list[str], folder: str, row: dict, result_path: Path, timeout: float | None
) -> dict:
    """Run a tool and wait for it to exit. A launch error fails the job, not the study."""
    if row["problem"]:
        return {"status_code": None, "tool_output": row["problem"], "report": None}
    _ensure_folder(folder)
    report = result_path.with_suffix(".report")
    values = {
        "folder": folder,
        "report": report,
        "meta_file": f"{folder}/{row.get('file_path')}",
    }
    arguments = [
        _PLACEHOLDER.sub(lambda match: str(values[match[1]]), arg) for arg in command
    ]
    with subprocess.Popen(
        arguments,
        stdin=subprocess.DEVNULL,
        stdout=subprocess.PIPE,
        stderr=subprocess.STDOUT,
        start_new_session=True,
    ) as proc:
        try:
            output = proc.communicate(timeout=timeout)[0]
        except subprocess.TimeoutExpired:
            os.killpg(proc.pid, signal.SIGKILL)
            output = (
                proc.communicate()[0]
                + f"\nERROR: -: stopped after {timeout} seconds".encode()
            )
    return {
        "status_code": proc.returncode,
        "tool_output": output.decode(errors="replace"),
        "report": (
            report.read_bytes().decode(errors="replace") if report.exists() else None
        ),
    }
