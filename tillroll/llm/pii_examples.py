"""Self-supervised training examples for the PII model, for corpora without annotations.

Synthetic names and phone numbers are inserted into passages from the corpus, so the model learns the corpus's own text
as background. Phrases are generated from a small template grammar over the word classes of a `Lexicon`. Most templates
have a negative counterpart that uses the same context around non-PII, so the model learns word classes and their
combinations instead of memorizing phrases.

Each entity gets one mention with a clear contextual cue and several without, some with a different case or suffix.
Synthetic non-PII entities get the same uncued mentions, so only the skip edges can distinguish the two. This provides
the training signal for the skip-edge potentials.
"""

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import bounded_sample, doc_id, sanitized_text
from tillroll.llm.lexicon import Lexicon

# Template syntax: {} is the entity, <a|b> is a random choice, # is a digit, and [class] is a word from a lexicon class,
# an ordinary [word] or a pseudoword ([thing]). A capitalized class name produces a capitalized word.

# The entity in these templates is always a name, even if it is also an ordinary word.
EXPLICIT_NAME_TEMPLATES = (
    *["[Title]<.|.|> {}"] * 4,
    "\n[Greeting] [Title]<.|> {}<,|,\n|:\n>",
    "[title]<.|> {}",
    "<my|My|her|his|their|whose> name <is|is|was> {}",
    "<mein Name ist|ich heiße|je m'appelle|me llamo> {}",
    "\n<|Full |First |Last |Family |[Role] ><Name|name>: {}\n",
)
# The entity in these templates is a name unless it consists of ordinary words.
STRONG_CUE_TEMPLATES = (
    *["<\n|[word]. >[Greeting] {}<,|,\n|!|:\n>"] * 2,
    "\n<|Best |Kind |Many |[Word] >[farewell],< |\n|\n\n>{}\n",
    "<\n|[word]. >[Farewell],< |\n|\n\n>{}\n",
    "\n[Field]: {}<\n|\n|,| [act]>",
    "\n[Role]: {}\n",
    "<|[determiner] ><[role]|[Role]> {}",
    "[determiner] [role], {},",
)
# The entity in these templates is a name only if it also looks like one.
WEAK_CUE_TEMPLATES = (
    "{} [act]",
    "<|[word], >[act] {}",
    "<[act]|[Act]> <by|with|to> {}",
    "{}, ##,",
    "{}, [determiner] [role]",
)
NO_CUE_TEMPLATES = (
    *["{}"] * 3,
    "[function] {} [word]",
    "{},",
    "{}.",
    "[word]. {}",
    "\n{}",
    "{}'s",
    "({})",
    "{} [act]",
)
# Hard negatives: the same contexts without a person's name.
NEGATIVE_TEMPLATES = (
    "\n[Greeting] <[Role]|[Word]|[Word] [Role]|[Word] [Word]|[word]|[Determiner]|Sir or Madam|Sir><,|,\n|!>",
    "\n<[Farewell]|[Word] [farewell]>,< |\n><[Determiner] [Word] [Word]|[Role] [Word]|[function] [word]|[word]>",
    "\n[Word] <Name|name>: <[Word]|[Thing]|[word]|[thing]|[Word] [Word]>\n",
    "\n<[Field]|[Word]>: <[Word]|[word] [word]|[Word] [Word]|[Calendar]>\n",
    "\n[Word]: <[Thing]|[Thing] [Thing]|[Thing] [Word]>\n",
    "<[determiner]|[Determiner]> <[role]|[Role]|[Word]|[Thing]|[word]> [act] <[function]|[word]|[determiner]>",
    "<[Role]|[role]> <[Word]|[word]|[Word] [Word]>",
    "<[Thing]|[Family]|[Word]|[Given]|[Thing] [Thing]|[Given] [Family]|[Thing] [Word]> [Place]",
    "<in|at|near|from|to|of|on|the> <[Thing]|[Thing] [Thing]|[Word] [Thing]|[Thing] [Word]>",
    "\n[Word] [Word]<| [Word]| [function] [Word]| [Function] [Word] [Word]>\n",
    "<[WORD] [WORD]|[THING]|[WORD]|[Calendar]|[act] [Calendar]|[Word] [initial]. [Word]>",
    "<[title]|[greeting]|[field]|[dialling]|[particle]|[farewell]> <[function]|[determiner]|[word]|[thing]>",
    "[thing] <[title]|[title]|[particle]|[family]> [thing]",
    "[word]. <[initial]. |[initial]. [initial]. ||[Particle] ><[Thing]|[Word]>",
    "[THING] [THING]<,|!|.|> [THING]<| [FUNCTION]| [PARTICLE]| [initial]> [THING]<|, [THING] [THING], [THING]>",
    "[thing] <[given]|[family]> [thing]",
    "[determiner] name <is|was> <[function]|[determiner]|[word]>",
    "<#|##|###> ms<.|.|> <[Word]|[Thing]|[Determiner]|[Function]|[function]>",
    "[word]. <[Function]|[Determiner]|[Word]|[Role]> <[act]|[word]>",
    # Many family names are also ordinary words.
    "[word]<. |.\n>[Family] [word]",
    "<I|[function] I|A> <[act]|[word]>",
)
PHONE_CONTEXT_TEMPLATES = (
    "<[dialling]|[Dialling]><:|:|.|.:||> {}",
    "<[dialling]|[Dialling]> <me|us|him|her|them|back> <at|on> {}",
    "<[dialling]|[Dialling]> <number|no.><:|| is> {}",
    "[determiner] [dialling] is {}",
)
NUMBER_CONTEXT_TEMPLATE = (
    "<[word]|[Word]><| number| no.| [function]><:|| is| [function]> {}"
)
# These formats can only be identified as phone numbers from context.
AMBIGUOUS_NUMBER_FORMATS = (
    "###-####",
    "### ### ####",
    "0### ######",
    "0#### ######",
    "0## #### ####",
    "0## #######",
    "#" * 10,
)
PHONE_NUMBER_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    *AMBIGUOUS_NUMBER_FORMATS,
)
OTHER_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#.#",
    "####-##-##",
    "######",
    "#" * 16,
    "#.#.###",
    "###-###",
    "##/##/####",
)
FAMILY_NAME_TEMPLATES = (
    "<O'|Mc|D'>[Thing]",
    "<van|von|de|van der|de la|[particle]> [Thing]",
    "[Thing]-<[Thing]|[Family]>",
)
NON_PERSON_NAME_TEMPLATES = (
    "[Thing]",
    "[Thing] [Thing]",
    "<[Thing]|[Thing]|[Family]|[Family]|[Given]>",
)

_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# (template, entity text, PII kind or None for non-PII)
Mention = tuple[str, str, str | None]


def generate_self_supervised_examples(
    documents_df: DataFrame,
    count: int = 800,
    max_chars: int = 2_000,
    seed: int = 42,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Generate `count` rows of `text` and `spans` for `fit_pii_model`.

    Passages come from a seeded sample of texts of at most `max_chars` characters and are reused if there are fewer
    than `count`. If there are none, the examples contain only synthetic text.
    """
    texts_df = documents_df.select(doc_id(), sanitized_text()).where(
        F.length("text").between(1, max_chars)
    )
    passages = [row.text for row in bounded_sample(texts_df, count).collect()] or [""]
    generator = _ExampleGenerator(lexicon or Lexicon.load(), random.Random(seed))
    return documents_df.sparkSession.createDataFrame(
        list(map(generator.example, islice(cycle(passages), count))), _EXAMPLE_SCHEMA
    )


@dataclass(frozen=True)
class _ExampleGenerator:
    lexicon: Lexicon
    chance: random.Random

    def example(self, passage: str) -> tuple[str, list[tuple]]:
        """Insert synthetic mentions at distinct word positions in the passage and return the text and its PII spans."""
        mentions = [
            *self._person(),
            *self._person(),
            *self._strangers(),
            *self._numbers(),
        ]
        mentions += self._things(re.findall(r"\w+", passage))
        words = re.findall(r"\S+\s*", f"{passage} ")
        words += [
            self._drawn("<[function]|[determiner]|[word]> ")
            for _ in range(2 * len(mentions) - len(words))
        ]
        mention_by_position = dict(
            zip(self.chance.sample(range(len(words)), len(mentions)), mentions)
        )
        text, spans = "", []
        for position, word in enumerate(words):
            if position in mention_by_position:
                template, entity, kind = mention_by_position[position]
                prefix, _, suffix = self._drawn(template).partition("{}")
                start = len(text) + len(prefix)
                spans += [(kind, start, start + len(entity))] if kind else []
                text += re.sub(r"(?<!\n)\Z", " ", prefix + entity + suffix)
                word = (
                    word.capitalize()
                    if text.endswith((". ", "! ", "\n"))
                    else word.lower()
                )
            text += word
        return text, spans

    def _person(self) -> list[Mention]:
        """Generate mentions of one person: an introduction by explicit cue or email address, plus uncued mentions."""
        given = self._drawn("<[Given]|[Thing]>")
        family = self._family_name()
        variants = self.chance.choice(
            [[f"{given} {family}", family, family, given], [family]]
        )
        introduction = (
            self.chance.choice(EXPLICIT_NAME_TEMPLATES),
            variants[0],
            "name",
        )
        if self.chance.random() < 0.25:
            family = self._drawn("<[Family]|[Thing]|[Thing]>")
            variants = [f"{given} {family}", family]
            email = self._drawn(f"{given}<.|.|_>{family}@[thing].example").lower()
            introduction = (
                ("{}", email, "email")
                if email.isascii()
                else (EXPLICIT_NAME_TEMPLATES[0], variants[0], "name")
            )
        if len(family) > 4:
            variants += [
                self._drawn(
                    f"<{family}s|{family.rstrip('aeio')}<a|i|es>|{family.upper()}>"
                )
            ]
        return [
            introduction,
            *self._bare(variants, "name"),
            *self._twins(family.split()[-1], "name"),
        ]

    def _strangers(self) -> list[Mention]:
        """Generate names that occur only once, so they must be detected from local context and the name alone."""
        common = (
            "[Given] <||||[initial]. |[Given] ><[Family]|[Family]|[Thing]|[Thing]|"
            + self._family_name()
            + ">"
        )
        uncommon = "<[Given]|[Given]|[Thing]|[Thing] [Thing]|[Thing] [Family]|[initial]. [Thing]>"
        combinations = [
            (EXPLICIT_NAME_TEMPLATES, self._family_name()),
            (EXPLICIT_NAME_TEMPLATES, self.chance.choice([common, uncommon])),
            (STRONG_CUE_TEMPLATES, common),
            (STRONG_CUE_TEMPLATES, uncommon),
            (STRONG_CUE_TEMPLATES, "[Thing]"),
            (EXPLICIT_NAME_TEMPLATES, "<[Thing]|[Thing]|[Word]>"),
            (WEAK_CUE_TEMPLATES, f"<{common}|[Given]|[Family]|[Thing] [Thing]>"),
            (NO_CUE_TEMPLATES, common),
        ]
        mentions = []
        for templates, name_template in combinations:
            case_fns = [
                str,
                str.upper,
                (
                    str.lower
                    if templates is EXPLICIT_NAME_TEMPLATES and name_template == common
                    else str
                ),
            ]
            (apply_case,) = self.chance.choices(case_fns, [12, 1, 2])
            mentions.append(
                (
                    self.chance.choice(templates),
                    apply_case(self._drawn(name_template)),
                    "name",
                )
            )
        return [
            *mentions,
            *self._sometimes(0.15, ("{}", self._drawn("[given] [family]"), "name")),
        ]

    def _numbers(self) -> list[Mention]:
        phone, country_code = self._drawn(*PHONE_NUMBER_FORMATS), self._drawn("#", "##")
        phone_mention = (self.chance.choice(PHONE_CONTEXT_TEMPLATES), phone, "phone")
        if len(phone) > 9 and self.chance.random() < 0.3:
            phone_mention = ("{}", f"+{country_code} {phone}", "phone")
        grouped_format = self.chance.choice(".,- /").join(
            ["<#|#|##|###|####>"] * self.chance.randint(2, 5)
        )
        other_numbers = [
            self._drawn(*AMBIGUOUS_NUMBER_FORMATS),
            self._drawn(*OTHER_NUMBER_FORMATS, country_code, *[grouped_format] * 8),
        ]
        non_phone_mention = (
            NUMBER_CONTEXT_TEMPLATE,
            self._drawn(*AMBIGUOUS_NUMBER_FORMATS),
            None,
        )
        return [
            *(phone_mention, *self._bare([phone], "phone"), non_phone_mention),
            *(
                mention
                for number in other_numbers
                for mention in self._bare([number], None)
            ),
            (
                self.chance.choice(PHONE_CONTEXT_TEMPLATES),
                self._drawn(*AMBIGUOUS_NUMBER_FORMATS),
                "phone",
            ),
            *self._sometimes(
                0.2,
                (
                    PHONE_CONTEXT_TEMPLATES[0],
                    self._drawn(*OTHER_NUMBER_FORMATS[:6]),
                    None,
                ),
            ),
        ]

    def _things(self, passage_words: Sequence[str]) -> list[Mention]:
        """Generate hard negatives for names: non-person entities, negative templates, generic emails and repeats."""
        first = self._drawn("<[Thing]|[Word]>")
        second = self._drawn("<[Thing]|[Thing]|[Word]>")
        passage_word = self.chance.choice(passage_words or ["and"]).lower()
        local_part = self._drawn(
            "[word]", passage_word if passage_word.isascii() else "[word]"
        )
        domain = self._drawn("[thing]")
        email_mentions = [
            ("{}", self._drawn(f"{local_part}<|.##>@{domain}.example"), "email")
        ]
        return [
            *self._bare(
                self.chance.choice(
                    [[f"{first} {second}", second], [second, second, f"{second}s"]]
                ),
                None,
            ),
            *self._bare([self._drawn(*NON_PERSON_NAME_TEMPLATES)], None),
            *self._bare([self._drawn("[Thing]")], None),
            *self._twins(second, None),
            *(
                (template, "", None)
                for template in self.chance.choices(NEGATIVE_TEMPLATES, k=10)
            ),
            *self._sometimes(
                0.3,
                *email_mentions,
                *self._bare([local_part.capitalize(), domain.capitalize()], None),
            ),
            *self._sometimes(
                0.3,
                (
                    "{}",
                    " ".join([passage_word.capitalize()] * self.chance.randint(2, 12)),
                    None,
                ),
            ),
        ]

    def _family_name(self) -> str:
        simple_name = self._drawn(
            "[Thing]", "[Thing]", "[Thing]", "[Family]", "[Family]", "[Word]"
        )
        return (
            self._drawn(*FAMILY_NAME_TEMPLATES)
            if self.chance.random() < 0.2
            else simple_name
        )

    def _bare(self, variants: Sequence[str], kind: str | None) -> list[Mention]:
        # Non-PII entities get an extra mention in place of an introduction, so mention count doesn't leak the label.
        templates = self.chance.choices(
            NO_CUE_TEMPLATES, k=self.chance.choice([0, 1, 2, 3, 4, 6]) + (kind is None)
        )
        return [
            (template, self.chance.choice(variants), kind) for template in templates
        ]

    def _twins(self, entity: str, kind: str | None) -> list[Mention]:
        """Occasionally generate a lowercase non-PII use of the entity, and a mention that repeats it three times."""
        lowercase_mentions = self._sometimes(
            0.15, ("<||[determiner] |/users/>{}", entity.lower(), None)
        )
        return [
            *lowercase_mentions,
            *self._sometimes(0.05, ("{}", " ".join([entity] * 3), kind)),
        ]

    def _sometimes(self, probability: float, *mentions: Mention) -> Sequence[Mention]:
        return mentions if self.chance.random() < probability else ()

    def _drawn(self, *templates: str) -> str:
        """Pick a random template and expand its choices, digits and word classes."""
        text = self.chance.choice(templates)
        num_replaced = True
        while num_replaced:
            text, num_replaced = re.subn(
                r"<([^<>]*)>",
                lambda match: self.chance.choice(match[1].split("|")),
                text,
            )
        text = re.sub("#", lambda _: self.chance.choice(string.digits), text)
        return re.sub(r"\[(\w+)\]", lambda match: self._word(match[1]), text)

    def _word(self, word_class: str) -> str:
        if word_class == "initial":
            return self.chance.choice(string.ascii_uppercase)
        if word_class.lower() == "word":
            # Sample common words more often, as in real text.
            word = self.lexicon.ordinary[
                int(len(self.lexicon.ordinary) * self.chance.uniform(0.1, 1) ** 2) - 1
            ]
        elif word_class.lower() == "thing":
            num_syllables = self.chance.choice([1, 2, 2, 3, 3, 3, 4, 4])
            word = self._drawn(
                "<b|d|f|g|k|l|m|n|p|r|s|t|v|w|z><a|e|i|o|u>" * num_syllables
                + "<|||k|l|n|r>"
            )
        else:
            word = self.chance.choice(self.lexicon.classes[word_class.lower()])
        return (
            word.upper()
            if word_class.isupper()
            else word.capitalize() if word_class.istitle() else word
        )
