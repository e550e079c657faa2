"""Python workers serve many tasks, so each task has to leave little behind."""

from __future__ import annotations

import subprocess
import sys

from outagelens.llm.packing import pack_pieces

# Encodes made-up words in two tasks of one process, and prints the MB that stay in use.
_TASKS = r"""
import re
import numpy as np, pandas as pd
from outagelens.llm.packing import _pieces
from outagelens.llm.queries import tokenizer_definition
from outagelens.llm.storage import tidy

class Definition:
    value = tokenizer_definition()

def used():
    return sum(map(int, re.findall(r"\nPss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read()))) / 1000

def documents(seed):
    for _ in range(4):
        words = np.random.default_rng(seed).integers(0, 1 << 40, (100, 500))
        yield pd.DataFrame({"doc_id": range(100), "text": [" ".join(map(hex, w)) for w in words]})

before = used()
for seed in range(2):
    for _ in tidy(_pieces(Definition, "doc_id", 1024, 2))(documents(seed)):
        pass
print(used() - before)
"""


def test_a_task_gives_its_memory_back():
    left = subprocess.run([sys.executable, "-c", _TASKS], capture_output=True, text=True, check=True).stdout
    assert float(left) < 30  # about 54 if the worker keeps what it took


def test_placing_pieces_starts_no_python_worker(spark):
    packed = pack_pieces(spark.range(9).selectExpr("id AS doc_id", "0 AS piece", "400 + id AS length"))
    assert packed.count() == 9
    assert "LocalRelation [length" in packed._jdf.queryExecution().analyzed().toString()
