"""Numbered runs of a job under one folder: a stopped run can be resumed, and readers only ever see finished runs.

A run writes its tables into a folder of its own. When all are complete, one small file, ``published.json``, publishes
them together; it appears in a single rename. Readers open the latest run that has it. Nothing is overwritten or deleted: tables
of earlier runs stay readable, and remain until their owner removes them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.session import file_system

PUBLISHED = "published.json"


@dataclass(frozen=True)
class Run:
    spark: SparkSession
    store: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.store.rstrip('/')}/run-{self.number:06d}/{name}"

    def _exists(self, name: str) -> bool:
        fs, path = file_system(self.spark, self.path(name))
        return fs.exists(path)

    @property
    def is_published(self) -> bool:
        return self._exists(PUBLISHED)

    def step(self, name: str, build: Callable[[], DataFrame]) -> str:
        """Folder in this run with the rows of ``build()``, which are only computed if no earlier attempt finished them."""
        fs, path = file_system(self.spark, self.path(""))
        for attempt in fs.listStatus(path) if fs.exists(path) else []:
            folder = attempt.getPath().getName()
            if folder.rpartition("-")[0] == name and self._exists(f"{folder}/_SUCCESS"):
                return folder
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        build().write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(self.path(folder))
        return folder

    def publish(self, folders: dict[str, str], note: str = "") -> None:
        """Let readers see this run: ``folders`` holds the folder in this run of each table. ``note`` is kept with them."""
        fs, draft = file_system(self.spark, self.path(f"_{PUBLISHED}-{uuid.uuid4().hex[:8]}"))
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"folders": folders, "note": note}), "utf-8"))
        out.close()
        if not fs.rename(draft, file_system(self.spark, self.path(PUBLISHED))[1]) and not self.is_published:
            raise RuntimeError(f"run {self.number} couldn't be published")


@dataclass(frozen=True)
class Published:
    number: int
    tables: dict[str, DataFrame]
    note: str


def _runs(spark: SparkSession, store: str) -> list[Run]:
    fs, path = file_system(spark, store)
    names = [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []
    return [Run(spark, store, int(name[4:])) for name in sorted(names) if re.fullmatch(r"run-\d{6,}", name)]


def _open(run: Run) -> Published:
    content = json.loads(run.spark.read.text(run.path(PUBLISHED), wholetext=True).first()[0])
    return Published(run.number, {name: run.spark.read.parquet(run.path(folder)) for name, folder in content["folders"].items()}, content["note"])


def published_notes(spark: SparkSession, store: str) -> dict[int, str]:
    """The note of every published run, by its number, in order."""
    files = [run.path(PUBLISHED) for run in _runs(spark, store) if run.is_published]
    if not files:
        return {}
    rows = spark.read.text(files, wholetext=True).select("_metadata.file_path", "value").collect()
    return dict(sorted((int(re.search(r"run-(\d+)/", r["file_path"])[1]), json.loads(r["value"])["note"]) for r in rows))


def open_run(spark: SparkSession, store: str, number: int) -> Published:
    return _open(Run(spark, store, number))


def start_run(spark: SparkSession, store: str, resume: bool = True) -> Run:
    """The last run if it is unfinished and ``resume`` is set, else a new one. One job at a time may write to ``store``."""
    runs = _runs(spark, store)
    if resume and runs and not runs[-1].is_published:
        return runs[-1]
    run = Run(spark, store, runs[-1].number + 1 if runs else 1)
    fs, path = file_system(spark, run.path(""))
    fs.mkdirs(path)
    return run


def open_published(spark: SparkSession, store: str) -> Published:
    """The latest published run. All its tables come from that run, whatever is published later."""
    for run in reversed(_runs(spark, store)):
        if run.is_published:
            return _open(run)
    raise FileNotFoundError(f"no run under {store} has been published")
