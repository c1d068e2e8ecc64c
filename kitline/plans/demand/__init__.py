"""Material demand from production jobs: shortages, roll-ups, monthly demand and trends."""
