"""Table jobs: one function per migration target, composed from the operators."""
