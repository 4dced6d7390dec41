"""A small synthetic dataset of labelled URLs. The two classes differ only in their topic keywords."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.starters.prose import word

# Keywords typical of gambling, adult, pharmacy, scam, piracy, advertising and link farm sites.
BLOCKED_TOPICS = """bet bets betting casino gamble jackpot lottery poker roulette slots adult camgirls erotic escort
    nude porn sex xxx cheap-meds pills steroids viagra payday-loans free-money prize win-cash crack keygen torrent
    warez ads adserver clicks popunder track tracker backlinks link-farm spam""".split()
# Keywords typical of sites that should be included in a corpus.
ALLOWED_TOPICS = """academy archive art better-living books city classics climate college community cooking council
    culture daily docs education essays essex family forum garden guide health history journal kitchen law learn
    library magazine math museum music nature news open-source physics press readers recipes research review roads
    school science software sports stories study tech theatre times travel university weather wiki world""".split()

_SUBDOMAINS = "", "", "www.", "blog.", "m.", "en.", "shop."
_DOMAINS = "example.com", "example.net", "example.org", "example", "test"
_FOLDERS = "", "de/", "en/", "es/", "fr/", "2023/", "page/", "posts/"


def generate_labelled_urls(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate rows with a ``url`` and a ``blocked`` label that is true for a third of them."""
    rng = Random(seed)
    labels = [i % 3 == 0 for i in range(num_rows)]
    return spark.createDataFrame(
        pa.table(
            {"url": [_random_url(rng, label) for label in labels], "blocked": labels}
        )
    )


def _random_url(rng: Random, blocked: bool) -> str:
    def benign_word() -> str:
        return rng.choice([rng.choice(ALLOWED_TOPICS), word(rng)])

    topic = rng.choice(BLOCKED_TOPICS) if blocked else benign_word()
    site_name = rng.choice(
        [
            topic,
            f"{topic}-{benign_word()}",
            f"{benign_word()}-{topic}",
            benign_word() + topic,
        ]
    )
    slug = rng.choice([str(rng.randrange(10_000)), f"{benign_word()}-{benign_word()}"])
    if rng.random() < 0.2:
        site_name, slug = benign_word(), site_name
    host = f"{rng.choice(_SUBDOMAINS)}{site_name}.{rng.choice(_DOMAINS)}"
    return (
        f"https://{host}/{rng.choice(_FOLDERS)}{slug}{rng.choice(['', '/', '.html'])}"
    )
