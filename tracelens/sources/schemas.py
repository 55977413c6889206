"""Declared layout of the six cluster-trace tables.

Field order and meaning follow the public trace's data dictionary: every
table is a headerless, comma-separated, unquoted file set, sharded as
``<table>/part-?????-of-?????.csv.gz``. Times are microseconds from the
start of the trace (0 means "before the window", 2^63-1 "after the
window"); resource values are normalised to the largest machine.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Time sentinels used by the trace.
TIME_BEFORE_WINDOW = 0
TIME_AFTER_WINDOW = 9223372036854775807

# Machine event codes.
MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE = 0, 1, 2

# Job and task event codes.
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL, LOST, UPDATE_PENDING, UPDATE_RUNNING = range(9)
END_EVENTS = (EVICT, FAIL, FINISH, KILL, LOST)

# Constraint comparison operators.
OP_EQUAL, OP_NOT_EQUAL, OP_LESS_THAN, OP_GREATER_THAN = 0, 1, 2, 3

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


JOB_EVENTS = _struct([
    ("time_us", _L), ("missing_info", _I), ("job_id", _L), ("event_type", _I),
    ("user_hash", _S), ("scheduling_class", _I), ("job_name", _S), ("logical_job_name", _S),
])

TASK_EVENTS = _struct([
    ("time_us", _L), ("missing_info", _I), ("job_id", _L), ("task_index", _I),
    ("machine_id", _L), ("event_type", _I), ("user_hash", _S), ("scheduling_class", _I),
    ("priority", _I), ("cpu_request", _D), ("memory_request", _D), ("disk_request", _D),
    ("different_machines", _B),
])

MACHINE_EVENTS = _struct([
    ("time_us", _L), ("machine_id", _L), ("event_type", _I), ("platform_id", _S),
    ("cpus", _D), ("memory", _D),
])

MACHINE_ATTRIBUTES = _struct([
    ("time_us", _L), ("machine_id", _L), ("attribute_name", _S), ("attribute_value", _S),
    ("attribute_deleted", _B),
])

TASK_CONSTRAINTS = _struct([
    ("time_us", _L), ("job_id", _L), ("task_index", _I), ("comparison_operator", _I),
    ("attribute_name", _S), ("attribute_value", _S),
])

TASK_USAGE = _struct([
    ("start_time_us", _L), ("end_time_us", _L), ("job_id", _L), ("task_index", _I),
    ("machine_id", _L), ("cpu_rate", _D), ("canonical_memory_usage", _D),
    ("assigned_memory_usage", _D), ("unmapped_page_cache", _D), ("total_page_cache", _D),
    ("maximum_memory_usage", _D), ("disk_io_time", _D), ("local_disk_space_usage", _D),
    ("maximum_cpu_rate", _D), ("maximum_disk_io_time", _D), ("cycles_per_instruction", _D),
    ("memory_accesses_per_instruction", _D), ("sample_portion", _D),
    ("aggregation_type", _B), ("sampled_cpu_usage", _D),
])

SCHEMAS = {
    "machine_events": MACHINE_EVENTS,
    "machine_attributes": MACHINE_ATTRIBUTES,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
    "task_constraints": TASK_CONSTRAINTS,
}

TABLE_NAMES = tuple(SCHEMAS)

# Fields the data dictionary marks mandatory, per table, in declared order.
MANDATORY = {
    "machine_events": ("time_us", "machine_id", "event_type"),
    "machine_attributes": ("time_us", "machine_id", "attribute_name", "attribute_deleted"),
    "job_events": ("time_us", "job_id", "event_type"),
    "task_events": ("time_us", "job_id", "task_index", "event_type", "priority"),
    "task_usage": ("start_time_us", "end_time_us", "job_id", "task_index", "machine_id"),
    "task_constraints": ("time_us", "job_id", "task_index", "comparison_operator", "attribute_name"),
}

# Declared value domains of coded columns, inclusive bounds.
CODE_DOMAINS = {
    "machine_events": {"event_type": (0, 2)},
    "job_events": {"event_type": (0, 8), "scheduling_class": (0, 3)},
    "task_events": {"event_type": (0, 8), "scheduling_class": (0, 3), "priority": (0, 11)},
    "task_constraints": {"comparison_operator": (0, 3)},
}

# Shard file pattern of each table, relative to the trace root.
SHARD_PATTERN = "{table}/part-?????-of-?????.csv.gz"
