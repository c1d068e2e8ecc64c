"""Supply planning: netting, stock projections, purchasing and suppliers."""
