"""DataFrame operators: tessellation, roll-ups and other reusable steps."""
