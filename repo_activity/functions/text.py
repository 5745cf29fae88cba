"""Text rules for repository names and actor logins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix GitHub gives the logins of app and bot accounts.
BOT_SUFFIX = "[bot]"


def org_of(repo) -> Column:
    """Organisation of an ``owner/name`` repository: the text before the first
    slash; '' for a name starting with '/'; NULL without a slash or for NULL."""
    repo = F.col(repo) if isinstance(repo, str) else repo
    return F.when(repo.contains("/"), F.substring_index(repo, "/", 1))


def is_bot(actor) -> Column:
    """True for a login ending with '[bot]' (case-sensitive); NULL counts as not a bot."""
    actor = F.col(actor) if isinstance(actor, str) else actor
    return F.coalesce(actor.endswith(BOT_SUFFIX), F.lit(False))
