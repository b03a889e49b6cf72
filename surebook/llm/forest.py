"""A random forest trained with MLlib and evaluated with built-in functions, so it can also score array elements."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, expr, lit, when

from surebook.functions.arrays import evaluate_once
from surebook.operators.frames import literal_array
from surebook.sources.workspace import new_scratch_path

_NODE_SCHEMA = "feature int, threshold double, low int, high int, share double"


@dataclass(frozen=True)
class Forest:
    """Trees flattened into one node list. Leaves point to themselves, so every traversal can run ``depth`` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def constant(cls, probability: float) -> "Forest":
        """Create a forest that predicts the same probability for every input."""
        return cls(
            [
                {
                    "feature": 0,
                    "threshold": 0.0,
                    "low": 0,
                    "high": 0,
                    "share": probability,
                }
            ],
            [0],
            0,
        )

    @classmethod
    def train(cls, train_df: DataFrame, trees: int, depth: int) -> "Forest":
        """Train on a materialised DataFrame with ``features`` (an array of doubles) and a boolean ``label``."""
        classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0)
        model = classifier.fit(
            train_df.select(
                array_to_vector(col("features")).alias("features"),
                expr("double(label)"),
            )
        )
        model_path = new_scratch_path(train_df.sparkSession, "forest")
        model.save(model_path)
        node_rows = (
            train_df.sparkSession.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        node_indices = {
            (node.treeID, node.id): index for index, node in enumerate(node_rows)
        }
        nodes = [
            {
                "feature": max(node.split.featureIndex, 0),
                "threshold": (node.split.leftCategoriesOrThreshold or [0.0])[0],
                "low": node_indices.get((node.treeID, node.leftChild), index),
                "high": node_indices.get((node.treeID, node.rightChild), index),
                "share": sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1),
            }
            for index, node in enumerate(node_rows)
        ]
        # With very few rows, a tree's bootstrap sample may be empty. Exclude such trees from the ensemble.
        roots = [
            index
            for index, node in enumerate(node_rows)
            if node.id == 0 and sum(node.impurityStats)
        ]
        return cls(nodes, roots, depth) if roots else cls.constant(0.5)

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability for a feature array by averaging leaf probabilities across trees."""
        nodes = literal_array(self.nodes, _NODE_SCHEMA)

        def average_predictions(values: Column) -> Column:
            def select_child(node: Column, _level: Column) -> Column:
                return nodes[
                    when(
                        values[node["feature"]] <= node["threshold"], node["low"]
                    ).otherwise(node["high"])
                ]

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + aggregate(
                        array_repeat(lit(0), self.depth), nodes[root], select_child
                    )["share"]
                )

            return aggregate(lit(self.roots), lit(0.0), add_tree_prediction) / len(
                self.roots
            )

        return evaluate_once(features, average_predictions)
