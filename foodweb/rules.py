"""Fixed vocabularies of the diet study: labels, id prefixes, rename rules and diet categories.

Every job takes these as default arguments, so a caller can pass other values.
"""

from __future__ import annotations

# Interaction labels that put the predator in the source column.
FORWARD_LABELS = ("eats", "preysOn")
# Interaction labels that put the prey in the source column.
INVERSE_LABELS = ("eatenBy", "preyedUponBy")
FEEDING_LABELS = FORWARD_LABELS + INVERSE_LABELS

# The dictionary namespace of fish predators, and the prefix before their integer species code.
FISH_NAMESPACE = "FBC:FB"
SPECIES_CODE_PREFIX = "FBC:FB:SpecCode:"

# Relation labels of a term lookup.
SAME_AS = "SAME_AS"
NONE = "NONE"

# Most dictionary entries one provided term may stand for; the smallest ids are kept.
MAX_LINKS_PER_TERM = 125

# Order-name rename rules, applied one after the other in this order (variant, replacement).
ORDER_SYNONYMS = (
    ("Anthoathecatae", "Anthoathecata"),
    ("Bdelloidea", "Bdelloida"),
    ("Golfingiida", "Golfingiiformes"),
    ("Lucinida", "Lucinoida"),
    ("Mysidacea", "Mysida"),
    ("Nuculanida", "Nuculida"),
    ("Nuculanoida", "Nuculoida"),
    ("Nuculida", "Nuculoida"),
    ("Thalassionematales", "Thalassiosirales"),
    ("Thalassiophysales", "Thalassiosirales"),
    ("Venerida", "Veneroida"),
    ("Verongiida", "Verongida"),
)

# Class-name rename rules (variant, replacement).
CLASS_SYNONYMS = (("Actinopteri", "Actinopterygii"),)

SYNONYMS = {"order": ORDER_SYNONYMS, "class": CLASS_SYNONYMS}

# The 29 diet categories of the matrix in column order: (name, includes, excludes).
# A category without includes and excludes matches a lineage holding its own name.
# Mollusca_other excludes Clitellata rather than Polyplacophora, and Brachiopoda sits
# among the arthropods; both are kept so that results stay comparable with published matrices.
DIET_CATEGORIES = (
    ("Anthozoa", (), ()),
    ("Cnidaria_other", ("Cnidaria",), ("Anthozoa",)),
    ("Polychaeta", (), ()),
    ("Clitellata", (), ()),
    ("Annelida_other", ("Annelida",), ("Polychaeta", "Clitellata")),
    ("Polyplacophora", (), ()),
    ("Bivalvia", (), ()),
    ("Gastropoda", (), ()),
    ("Cephalopoda", (), ()),
    ("Mollusca_other", ("Mollusca",), ("Clitellata", "Bivalvia", "Gastropoda", "Cephalopoda")),
    ("Brachiopoda", (), ()),
    ("Ostracoda", (), ()),
    ("Maxillopoda", (), ()),
    ("Malacostraca", (), ()),
    ("Insecta", (), ()),
    ("Arthropoda_other", ("Arthropoda",), ("Brachiopoda", "Ostracoda", "Maxillopoda", "Malacostraca", "Insecta")),
    ("Ophiuroidea", (), ()),
    ("Echinoidea", (), ()),
    ("Holothuroidea", (), ()),
    ("Echinodermata_other", ("Echinodermata",), ("Ophiuroidea", "Echinoidea", "Holothuroidea")),
    ("Actinopterygii", (), ()),
    ("Chondrichthyes", (), ()),
    ("Amphibia", (), ()),
    ("Reptilia", (), ()),
    ("Aves", (), ()),
    ("Mammalia", (), ()),
    ("Chordata_other", ("Chordata",), ("Actinopterygii", "Chondrichthyes", "Amphibia", "Reptilia", "Aves", "Mammalia")),
    ("Animalia_other", ("Animalia",), ("Cnidaria", "Annelida", "Mollusca", "Arthropoda", "Echinodermata", "Chordata")),
    ("Plantae", (), ()),
)

CATEGORY_NAMES = tuple(name for name, _, _ in DIET_CATEGORIES)


def composed_synonyms(rules):
    """Whole-value mapping that results from applying the ordered rules one after the other."""
    result = {}
    for variant, _ in rules:
        value = variant
        for old, new in rules:
            if value == old:
                value = new
        result[variant] = value
    return result
