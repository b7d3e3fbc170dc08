"""Fault injection: interrupt a job after its data is written but before it is committed."""

from functools import partial

from casetally.sources import files


def inject_failure_at_marker(monkeypatch, fail_at: int) -> None:
    """Interrupt the job just before it writes its ``fail_at``-th success marker or manifest."""
    countdown = iter(range(fail_at - 1, -1, -1))

    def commit_or_fail(commit, *args):
        if next(countdown, None) == 0:
            raise InterruptedError
        commit(*args)

    for name in ("mark_success", "publish"):
        monkeypatch.setattr(files, name, partial(commit_or_fail, getattr(files, name)))
