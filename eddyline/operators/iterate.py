"""Iteration over whole tables.

* :func:`iterate_bulk` applies a step to every row a fixed number of times.
* :func:`iterate_until` feeds rows back through a step until each meets an exit test,
  stepping every row at least once, and collects rows as they leave.

Steps are DataFrame transformations, so each round is distributed. Lineage is cut every
``checkpoint_every`` rounds with a reliable checkpoint in the cluster's checkpoint
folder, so long loops neither grow their plans nor lose work when an executor dies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

Step = Callable[[DataFrame], DataFrame]


def iterate_bulk(df: DataFrame, step: Step, rounds: int, checkpoint_every: int = 0) -> DataFrame:
    out = df
    for i in range(1, rounds + 1):
        out = step(out)
        if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
            out = out.checkpoint()
    return out


def iterate_until(df: DataFrame, step: Step, done: Callable[[DataFrame], Column],
                  max_rounds: int = 1000, checkpoint_every: int = 4) -> DataFrame:
    """Rows after the first round at which ``done`` holds (every row steps at least once)."""
    finished: list[DataFrame] = []
    active = df
    for i in range(1, max_rounds + 1):
        active = step(active)
        if checkpoint_every and i % checkpoint_every == 0:
            active = active.checkpoint()
        cond = done(active)
        finished.append(active.filter(cond))
        active = active.filter(~cond)
        if active.isEmpty():
            break
    else:
        raise RuntimeError(f"rows still active after {max_rounds} rounds")
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
