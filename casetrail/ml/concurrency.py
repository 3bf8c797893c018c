"""Running independent model fits at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Call each zero-argument task from its own thread and return the results in
    task order.  Spark runs the jobs the tasks submit side by side, so several
    small fits share the cluster instead of queueing; an error in any task is
    raised here."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
