"""A small starter dataset of labelled synthetic URLs, generated from word lists."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.expressions import create_text_table
from blotter.llm.urls import ALLOW, BLOCK

# Keywords for site categories commonly blocked from corpora, one line per category: gambling, drugs, adult content,
# advertising and tracking, financial scams, phishing and piracy.
BLOCKED_WORDS = """
    casino poker slots jackpot roulette blackjack bets betting lotto gamble wager bingo spins
    pills viagra cialis steroids xanax tramadol rxmeds
    adult porn xxx escort nude camgirls hookup erotic sexchat
    ads adserver advert track tracker clicks banner popup affiliate
    spam scam payday quickcash getrich giveaway prizes sweepstakes replica airdrop
    phishing malware verifyaccount securelogin walletunlock
    warez keygen cracked torrent pirate
""".split()

# Keywords for benign sites.
ALLOWED_WORDS = """
    news daily times herald journal magazine review weather radio press
    university college school library museum archive institute research science history
    city county council court health hospital clinic transit water energy
    garden kitchen recipes travel hiking cycling football chess music theatre photo books poetry
    docs developer software code data cloud forum wiki manual guide tutorial
    market store furniture tools bank insurance careers family nature design studio
""".split()

# Words that occur in both classes, which the model must learn to discount.
NEUTRAL_WORDS = "best top free cheap online my the world hub zone club live plus now win net pro".split()
SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "shop.", "cdn.", "app.")
SUFFIXES = (
    "com org net info io de fr es co.uk example.com example.org example.net".split()
)
SECTIONS = (
    "en de fr es articles posts page view item category about help 2019 2024".split()
)
PATH_SUFFIXES = ("", "", "/", ".html", ".php", "/index.html")


def generate_example_urls(count: int = 3000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(url, verdict)`` rows. Blocked URLs have a blocked word in the host or, less often, only the path."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        blocked_part = rng.choices([None, "host", "path"], [6, 3, 1])[0]
        name = _generate_name(
            rng, BLOCKED_WORDS if blocked_part == "host" else ALLOWED_WORDS
        )
        sections = rng.sample(SECTIONS, rng.randrange(3))
        segments = [
            *sections,
            rng.choice([str(rng.randrange(10**5)), _generate_name(rng, ALLOWED_WORDS)]),
        ]
        if blocked_part == "path":
            segments[-1] = "-".join(rng.sample(BLOCKED_WORDS, 2))
        path = (
            "/"
            if blocked_part != "path" and rng.random() < 0.1
            else f"/{'/'.join(segments)}{rng.choice(PATH_SUFFIXES)}"
        )
        rows.append(
            (
                f"https://{rng.choice(SUBDOMAINS)}{name}.{rng.choice(SUFFIXES)}{path}",
                BLOCK if blocked_part else ALLOW,
            )
        )
    return rows


def _generate_name(rng: random.Random, keywords: Sequence[str]) -> str:
    """Combine a keyword with up to two topic, neutral or random words. Benign names may omit the keyword."""
    random_word = "".join(
        rng.choice(string.ascii_lowercase) + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    base_word = (
        random_word
        if keywords is ALLOWED_WORDS and rng.random() < 0.3
        else rng.choice(keywords)
    )
    words = [
        base_word,
        *rng.sample(
            [rng.choice(keywords), rng.choice(NEUTRAL_WORDS), random_word[::-1]],
            rng.randrange(3),
        ),
    ]
    rng.shuffle(words)
    return rng.choice(["-", "-", ""]).join(words)


def create_labelled_urls(spark: SparkSession) -> DataFrame:
    """Return the rows from ``generate_example_urls`` as a DataFrame for ``train_url_model``."""
    return create_text_table(spark, ("url", "verdict"), generate_example_urls())
