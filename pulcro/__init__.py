"""Pulcro cleans text-heavy tables, such as help-desk exports, and estimates their LLM token costs."""

from pulcro.functions.registry import BUILT_IN, Registry
from pulcro.operators.pricing import PriceList
from pulcro.plans.cleaning import clean
from pulcro.plans.folder import clean_folder
from pulcro.plans.resume import resume_folder
from pulcro.plans.spec import Rules, Spec, SpecError, parse_rules, parse_spec
from pulcro.plans.tickets import STANDARD_RULES
from pulcro.plans.token_report import price_workbooks
from pulcro.session import build_session

__all__ = [
    "BUILT_IN",
    "STANDARD_RULES",
    "PriceList",
    "Registry",
    "Rules",
    "Spec",
    "SpecError",
    "build_session",
    "clean",
    "clean_folder",
    "parse_rules",
    "parse_spec",
    "price_workbooks",
    "resume_folder",
]
