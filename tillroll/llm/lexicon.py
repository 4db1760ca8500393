"""Word lists (gazetteers) that give the PII model prior knowledge about words.

The lists are not rules: a word's class is just one feature, whose weight the model learns. They are short and mostly
English, with some German, French and Spanish. Supply larger lists, such as census name data, where available.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.characters import (
    to_code_points,
    make_span_hasher,
    translate_code_points,
    unaccented,
)
from tillroll.llm.tokenizing import default_tokenizer_file

# A word listed in multiple classes is assigned to the first.
WORD_CLASSES = {
    "title": """mr mrs ms mx dr prof miss sir dame lady rev sgt capt lt col herr herrn frau monsieur madame mme mlle
        señor señora señorita sr sra doña""",
    "role": """patient doctor nurse professor judge officer detective captain senator governor mayor minister president
        director manager chairman secretary coach teacher student colleague friend neighbour neighbor brother sister
        mother father son daughter wife husband uncle aunt cousin customer client employee applicant candidate tenant
        landlord owner driver witness victim suspect defendant plaintiff attorney lawyer spokesman spokeswoman
        spokesperson editor reporter engineer researcher founder partner assistant supervisor member guest user
        madam kunde patientin kollege kollegin collègue paciente cliente""",
    "greeting": "dear hi hello hey liebe lieber hallo cher chère bonjour salut querido querida estimado estimada hola",
    "farewell": "regards sincerely faithfully truly cheers thanks wishes yours best grüße cordialement saludos",
    "field": """name surname forename from to cc bcc attn author sender recipient contact signature speaker attendees
        vorname nachname nom prénom nombre apellido""",
    "act": """said says told asked replied wrote writes added explained argued admitted recalled insisted agreed
        thinks believes signed called phoned emailed met married died born lives works worked joined resigned smiled
        laughed nodded written reviewed approved submitted posted edited sagte schrieb dit écrit dijo escribió""",
    "dialling": """phone telephone tel call ring dial mobile cell fax hotline telefon handy téléphone tél portable
        teléfono móvil""",
    "particle": "van von der den de del della di da dos du la le ter bin ibn al",
    "place": """street st road avenue ave lane square bridge park lake river valley county city island airport station
        university college school institute hospital museum library hall church hotel foundation bank inc ltd llc corp
        gmbh company group award prize straße platz rue calle""",
    "calendar": """monday tuesday wednesday thursday friday saturday sunday january february march april may june july
        august september october november december""",
    "determiner": "the a an this that these those our your my their its each every all some any no die das les el los",
    "function": """and or but if when while as than then so not also of in on at by for with about into near over after
        before since is are was were be been am has have had do does did can could would should must i we you he she it
        they me us him her his them who what which there here please und oder ist et ou est y es en""",
    "given": """aaron adam ahmed aisha alan albert alejandro alex alexander ali alice amanda amir amy ana andrea andreas
        andrew angela anna anne anthony antonio arjun arthur barbara ben benjamin bill bob brian bruno camille carl
        carlos carmen carol caroline catherine charles charlotte chloe chris christian christine christopher claire
        claudia daniel david deborah dennis diana diego dmitri donald edward elena elizabeth emily emma eric eva fatima
        felix fernando francesco francisco françois frank gabriel gary george giovanni giulia grace hannah hans harry
        hassan helen henry hiroshi hugo ibrahim ingrid isabel ivan jack jacob jacques james jan jane jason javier jean
        jeff jennifer jessica jim joe johannes john jonathan jorge josé joseph joshua juan julia julie jürgen karen karl
        kate katherine kenji kevin klaus lars laura lauren linda lisa louis luca lucas lucía lucy luis marco margaret
        maria marie mark marta martin mary matthew mehmet mei melissa michael michelle miguel mike mohammed monica
        muhammad nancy natalia nathan nicholas nicole nina noah olga oliver olivia omar oscar pablo patricia patrick
        paul pedro peter philip pierre piotr priya rachel rahul raj rebecca richard robert rosa ruth ryan sam samuel
        sandra sara sarah scott sean sergei simon sofia sophie stefan stephanie stephen steve steven susan sven thomas
        tim tom victor victoria wei william wolfgang yuki yusuf""",
    "family": """adams allen anderson baker becker bernard brown campbell carter chen clark cohen collins cook davies
        davis dubois dupont evans fernández fischer garcía gómez gonzález green gupta harris hernández hill hoffmann
        huang ivanov jackson jansen jensen johnson jones kelly khan kim king kumar lee lewis liu lópez martínez meyer
        miller mitchell moore moreau morgan morris müller murphy nelson nguyen nowak parker patel pérez phillips
        roberts robinson rodríguez rossi sánchez santos sato schmidt schneider sharma silva singh smith suzuki tanaka
        taylor thompson torres turner wagner walker wang weber white williams wilson wright yang young zhang""",
}


@dataclass(frozen=True)
class Lexicon:
    """Word lists by class (`classes`), plus the common words that are usually written in lowercase (`ordinary`)."""

    classes: Mapping[str, Sequence[str]]
    ordinary: Sequence[str]

    @classmethod
    def load(
        cls, tokenizer_file: str | None = None, **extra_words: Sequence[str]
    ) -> "Lexicon":
        """Load `WORD_CLASSES` plus `extra_words`, and a byte-level vocabulary's ordinary words, most frequent first.

        Such a vocabulary assigns ids by frequency, so "team" precedes "Team" while "smith" follows "Smith".
        `tokenizer_file` defaults to the tokenizer in the TOKENIZER_DIR directory.
        """
        tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {
            token[1:]: rank
            for token, rank in vocab.items()
            if re.fullmatch("Ġ[A-Za-z]{2,}", token)
        }
        ordinary = [
            word
            for word in ranks
            if word.islower() and ranks[word] < ranks.get(word.capitalize(), np.inf)
        ]
        classes = {
            name: [*words.split(), *extra_words.pop(name, ())]
            for name, words in WORD_CLASSES.items()
        }
        return cls(classes | extra_words, sorted(ordinary, key=ranks.get))

    def numbers(self, *class_names: str) -> list[int]:
        """Return the ids that `look_up` uses for the given classes."""
        return [list(self.classes).index(name) + 1 for name in class_names]

    def look_up(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class id (0 for none) and an is-ordinary flag for each hash of a lowercased word."""
        known_hashes, class_ids, is_ordinary = self._table
        indices = (
            pc.index_in(word_hashes, pa.array(known_hashes))
            .fill_null(len(known_hashes))
            .to_numpy()
        )
        return class_ids[indices], is_ordinary[indices]

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Class words also match in unaccented form, but accents are never stripped from the word being looked up.
        groups = [
            [*group, *("".join(map(unaccented, word)) for word in group)]
            for group in self.classes.values()
        ]
        groups.append(self.ordinary)
        words = [word for group in groups for word in group]
        code_points, starts = to_code_points(words)
        hashes = make_span_hasher(translate_code_points(code_points, str.lower))(
            starts, starts + list(map(len, words))
        )
        class_ids = np.repeat(
            [*range(1, len(groups)), 0], list(map(len, groups))
        ).astype(np.uint8)
        keys, first_idx = np.unique(hashes, return_index=True)
        return (
            keys,
            np.append(class_ids[first_idx], np.uint8(0)),
            np.append(np.isin(keys, hashes[class_ids == 0]), False),
        )
