"""Generic DataFrame operators; the hazard jobs in ``perilscope.plans`` compose them."""
