"""Production settings shared by the reports and the corpus pipeline."""

from tallyhouse.llm.mixing import MixtureLevel

# File names in the public tokenizer directory.
BPE_RANKS = "byte_bpe_50k.tiktoken"
FERTILITY_MODEL = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Documents have a source but no domain, so sources are mapped to domains here, five per domain.
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.25, "books": 0.2, "forums": 0.15}
SOURCE_DOMAINS = {
    f"src{number}": list(DOMAIN_WEIGHTS)[number // 5] for number in range(20)
}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

MIXTURE = (
    MixtureLevel("source", DOMAIN_WEIGHTS, other_weight=0.1, groups=SOURCE_DOMAINS),
    MixtureLevel("lang", LANGUAGE_WEIGHTS, other_weight=0.05),
    MixtureLevel("source"),
)
