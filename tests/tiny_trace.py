"""A hand-made miniature trace (all rows invented for the tests).

Machines: one that returns after removal, one that never returns, a blank
capacity pair and a half-blank pair. Jobs: a class match, a mismatch and a
job with a 64-bit id and no tasks. Tasks: a two-digit priority, priorities
either side of the low-priority cut-off, a tied mode, a blank machine and a
blank request. Usage: scientific notation, and a task with no events whose
slot holds two usage values.
"""

from __future__ import annotations

MACHINE_EVENTS = """\
0,1,0,pA,0.5,0.25
0,2,0,pA,0.25,0.25
0,3,0,pB,1,1
0,4,0,pB,,
0,5,0,pB,0.75,
100,1,1,pA,0.5,0.25
300,1,0,pA,0.5,0.25
400,3,1,pB,1,1
"""

JOB_EVENTS = """\
0,,10,0,u1,0,j1,l1
0,,20,0,u1,1,j2,l2
0,,6000000000,0,u2,3,j3,l3
"""

TASK_EVENTS = """\
0,,10,0,,0,u1,0,10,0.25,0.1,0.01,0
1,,10,0,1,1,u1,0,10,0.75,0.1,0.01,0
2,,10,0,1,2,u1,2,10,0.5,0.1,0.01,0
3,,20,0,2,1,u1,2,3,0.125,0.1,0.01,1
4,,20,1,3,1,u1,3,4,,,,
5,,30,0,3,1,u2,1,0,0.5,0.1,0.01,0
"""

TASK_USAGE = """\
0,300,10,0,1,0.25,,,,,,,,,,,,,0,0.25
300,600,10,0,1,0.5,,,,,,,,,,,,,0,0.5
0,300,20,0,2,0.125,,,,,,,,,,,,,1,6.25e-02
0,300,40,2,3,0.5,,,,,,,,,,,,,0,0.5
300,600,40,2,3,1,,,,,,,,,,,,,0,0.75
"""

TABLES = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}


def write_trace(folder: str) -> str:
    """Write each table as one gzip shard under ``folder``; returns ``folder``."""
    import gzip
    import os

    for table, text in TABLES.items():
        os.makedirs(f"{folder}/{table}", exist_ok=True)
        with gzip.open(f"{folder}/{table}/part-00000-of-00001.csv.gz", "wt") as fh:
            fh.write(text)
    return folder
