"""Plan-versus-actual analytics for a back office's case backlog, on Apache Spark."""

from casetally.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
