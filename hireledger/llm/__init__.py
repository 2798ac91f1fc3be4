"""Text preprocessing operators for language model training. Nothing else in the library depends on them."""

from hireledger.session import register_module_by_value

register_module_by_value(__name__)
