"""Edge weight regression using source and target effects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import double
from arcloom.operators.joins import lookup
from arcloom.sources.scratch import materialize, save

# Round parameters to this many decimals to mask differences in floating-point summation order.
DECIMALS = 6


@dataclass(frozen=True)
class WeightModel:
    """An additive model of ``ln(1 + exitw)``: intercept + source effect + target effect."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        edges: DataFrame,
        n_passes: int = 3,
        shrinkage: float = 1.0,
        huber_delta: float = 0.5,
    ) -> WeightModel:
        """Fit the source and target effects alternately, each on the other's residuals.

        ``shrinkage`` regularizes the effects of low-degree vertices towards 0, acting as that many
        typical edges. Residuals beyond ``huber_delta`` are penalized linearly (Huber loss), so a
        single outlier does not distort the effects of its endpoints.
        """
        examples = save(
            edges.selectExpr("src", "dst", "log1p(exitw) AS actual"), mean="avg(actual)"
        )
        model = cls(round(examples["mean"] or 0.0, DECIMALS), {})
        huber_weight = f"({double(huber_delta)} / greatest({double(huber_delta)}, abs(actual - estimate)))"
        for endpoint in ("src", "dst") * n_passes:
            residual = f"actual - estimate + {endpoint}_effect"
            effect = f"sum({huber_weight} * ({residual})) / (sum({huber_weight}) + {double(shrinkage)})"
            grouped = model._estimate(examples.rows).groupBy(endpoint)
            effects = grouped.agg(
                F.expr(f"round({effect}, {DECIMALS}) AS {endpoint}_effect")
            )
            model = cls(model.base, {**model.effects, endpoint: materialize(effects)})
        return model

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, the expected ``ln(1 + exitw)``, to rows with ``src`` and ``dst``."""
        estimated = self._estimate(pairs)
        return estimated.selectExpr(
            *pairs.columns, "greatest(estimate, 0D) AS predicted"
        )

    def _estimate(self, pairs: DataFrame) -> DataFrame:
        for endpoint in ("src", "dst"):
            if endpoint in self.effects:
                pairs = lookup(pairs, self.effects[endpoint], endpoint, "left").fillna(
                    {f"{endpoint}_effect": 0.0}
                )
            else:
                pairs = pairs.selectExpr("*", f"0D AS {endpoint}_effect")
        return pairs.selectExpr(
            "*", f"{double(self.base)} + src_effect + dst_effect AS estimate"
        )


def held_out_predictions(edges: DataFrame, is_held_out: str) -> DataFrame:
    """Return ``(src, dst, actual, predicted)`` for held-out edges after training on the rest."""
    model = WeightModel.fit(edges.filter(f"NOT ({is_held_out})"))
    held_out = edges.filter(is_held_out).selectExpr(
        "src", "dst", "log1p(exitw) AS actual"
    )
    return model.predict(held_out)
