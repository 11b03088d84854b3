"""Regex rules for secret detection."""

import hashlib
import re
from dataclasses import astuple, dataclass
from functools import cached_property


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret as leftmost, non-overlapping matches of ``pattern`` in ASCII mode.

    A match is discarded if its capture ``group`` is shorter than ``min_length``. Optional ``keywords`` act as a
    prefilter that lets most texts skip the regex, so every match must contain one of them, ignoring case.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @cached_property
    def version(self) -> str:
        """The rule's versioned identifier in the ledger. It changes whenever the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str, lowercase_text: str) -> list[tuple[int, int]]:
        """Return each secret's start and exclusive end in code points. ``lowercase_text`` is ``text.lower()``."""
        if self.keywords and not any(
            keyword in lowercase_text for keyword in self.keywords
        ):
            return []
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("passw", "secret", "token", "api"),
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[\w-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ("eyj",)),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES
