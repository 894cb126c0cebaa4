"""DataFrame operators on message deliveries (see :mod:`wharf.operators.messages`)."""
