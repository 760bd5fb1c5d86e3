"""Labelled examples for the secret tagger: synthetic secrets and hard negatives, inserted into real text.

No labelled dataset of live credentials is available, so every value here is randomly generated.
"""

import base64
import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

# Common setting names for secret and non-secret values.
SECRET_NAMES = """
    password passwd pwd pass passphrase db_password secret client_secret secret_key token auth_token access_token
    api_key apikey access_key private_key signing_key credential session_key
""".split()
PLAIN_NAMES = """
    name user host port path file version id request_id date color mode timeout size title email phone url
    encoding model
""".split()

# Prefixes of well-known access token formats.
TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "npm_", "hf_")

# Context templates. The value replaces the tilde, and a random word replaces each pair of empty braces.
ASSIGNMENT_TEMPLATES = (
    "{name}=~",
    "{name} = ~",
    '{name} = "~"',
    "{name}: ~",
    "{name}: '~'",
    '"{name}": "~",',
    "export {NAME}=~",
    "--{name} ~",
    "--{name}=~",
    "{}.{}.{name}=~",
    "{}={};{name}=~;{}={};",
    "{}({name}='~')",
    "the {name} is ~.",
    "<{name}>~</{name}>",
    "https://example.org/api?{name}=~&page=2",
)
SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer ~",
    "Authorization: Basic ~",
    "{}://{}:~@{}/{}",
    "{}://{}:~@{}.example.org",
    "curl -u {}:~",
    "login {} password ~",
    "-----BEGIN PRIVATE KEY-----\n~\n-----END PRIVATE KEY-----",
)
PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "missing",
    "${VALUE}",
    "********",
    "get_value()",
    "os.environ[key]",
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_SYMBOLS = "!#$%&*@^~_-"
# Leetspeak substitutions commonly used in passwords.
_LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$"}


def generate_labelled_examples(
    excerpts: Sequence[str], n_examples: int
) -> Iterator[tuple[str, str, str]]:
    """Yield ``(prefix, secret, suffix)`` examples. About half are negatives, with an empty secret."""
    rng = Random(0)
    for i in range(n_examples):
        words = (
            excerpts[i % len(excerpts)].split(" ")
            if excerpts
            else [_random_word(rng) for _ in range(8)]
        )
        insert_at = rng.randint(0, len(words))
        prefix, secret, suffix = (
            _generate_positive_example(rng)
            if rng.random() < 0.5
            else (_generate_negative_example(rng), "", "")
        )
        yield " ".join(words[:insert_at]) + rng.choice(
            "  \n"
        ) + prefix, secret, suffix + " " + " ".join(words[insert_at:])


def _generate_positive_example(rng: Random) -> tuple[str, str, str]:
    """Generate a secret in context. Random keys are secrets anywhere; weak passwords need a context cue."""
    has_context_cue = rng.random() < 0.75
    template = rng.choice(
        ASSIGNMENT_TEMPLATES + SECRET_CONTEXT_TEMPLATES
        if has_context_cue
        else ["~", "~", "~.", '"~"']
    )
    prefix, suffix = _render_context(rng, template, rng.choice(SECRET_NAMES))
    return (
        prefix,
        (
            _random_password(rng)
            if has_context_cue and rng.random() < 0.6
            else _random_key(rng)
        ),
        suffix,
    )


def _generate_negative_example(rng: Random) -> str:
    name = rng.choice(PLAIN_NAMES)
    value = _random_non_secret(rng)
    if rng.random() < 0.25:
        name = rng.choice(SECRET_NAMES)
        identifier = _random_word(rng)
        value = rng.choice(
            [
                *PLACEHOLDERS,
                f"{identifier}.{name}",
                f"{identifier}_{name}",
                f"{identifier}({name})",
            ]
        )
    template = (
        rng.choice(ASSIGNMENT_TEMPLATES)
        if rng.random() < 0.5
        else rng.choice(["~", "~", "(~)", "{name}"])
    )
    return value.join(_render_context(rng, template, name))


def _render_context(rng: Random, template: str, name: str) -> list[str]:
    """Render ``template`` and return the text before and after the value placeholder."""
    words = [_random_word(rng) for _ in range(template.count("{}"))]
    return template.format(*words, name=name, NAME=name.upper()).split("~")


def _random_key(rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return rng.choice(
        [
            random_string(_ALPHANUMERIC, 20, 64),
            random_string(string.ascii_uppercase + string.digits, 20, 32),
            rng.choice(TOKEN_PREFIXES) + random_string(_ALPHANUMERIC, 20, 48),
            base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode(),
            "eyJ"
            + ".".join(random_string(_ALPHANUMERIC + "-_", 20, 50) for _ in range(3)),
        ]
    )


def _random_password(rng: Random) -> str:
    word = rng.choice([str.lower, str.title])(_random_word(rng))
    symbol = rng.choice(_SYMBOLS)
    leet_word = "".join(
        rng.choice(letter + _LEET_SUBSTITUTIONS.get(letter, "")) for letter in word
    )
    return rng.choice(
        [
            rng.randbytes(rng.randint(5, 24)).hex(),
            "".join(rng.choices(_ALPHANUMERIC, k=rng.randint(8, 16))),
            "".join(rng.choices(_ALPHANUMERIC + _SYMBOLS, k=rng.randint(8, 32))),
            f"{_random_word(rng)}{rng.randrange(10_000)}",
            f"{_random_word(rng).title()}{rng.randrange(10_000)}{symbol}",
            f"{_random_word(rng).title()}{symbol}{_random_word(rng)}{rng.randrange(100)}",
            f"{leet_word}{symbol}{rng.choice([_random_word(rng).title(), rng.randrange(100)])}",
        ]
    )


def _random_non_secret(rng: Random) -> str:
    def digits(count: int) -> str:
        return "".join(rng.choices(string.digits, k=count))

    words = [_random_word(rng) for _ in range(rng.randint(2, 5))]
    suffixed_words = [
        word + rng.choice(["", "", str(8 << rng.randrange(7))]) for word in words
    ]
    return rng.choice(
        [
            words[0],
            digits(rng.randint(1, 19)),
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
            f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            f"+1 ({digits(3)}) 555-{digits(4)}",
            f"{words[0]}.{digits(2)}@mail{digits(1)}.example.com",
            f"https://{words[0]}.example.org/{words[1]}/{digits(4)}.html",
            "/" + "/".join(words) + ".txt",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            "#" + rng.randbytes(3).hex(),
            words[0] + digits(rng.randint(1, 3)),
            "_".join(words),
            "".join(word.title() for word in words),
            suffixed_words[0] + "".join(word.title() for word in suffixed_words[1:3]),
            "_".join([*suffixed_words, *words[:2]]).upper(),
            rng.choice([str.lower, str.upper, str.title])("".join(words)),
            " ".join(
                word.upper() + rng.choice("!#$%&*|") * rng.randint(0, 3)
                for word in words
            ),
        ]
    )


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(5)
    )[: rng.randint(2, 9)]
