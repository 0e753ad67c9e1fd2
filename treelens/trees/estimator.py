"""ID3 as a `pyspark.ml` estimator, for any DataFrame of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treelens.functions.entropy import JOINT
from treelens.trees import analysis
from treelens.trees.scoring import AT_LEAF, route_rows
from treelens.trees.spec import DEFAULT_THRESHOLD, TreeSpec
from treelens.trees.training import fit
from treelens.workspace import materialize

_MISSING_BRANCH_EXPRS = {
    "error": "raise_error(concat_ws('', 'A row has no branch for ', node.split_attribute, ' at \"', node.path, '\"'))",
    "keep": "NULL",
}


class _ID3Params(HasInputCols, HasLabelCol, HasPredictionCol, HasHandleInvalid):
    threshold = Param(
        Params._dummy(),
        "threshold",
        "fewest rows with which a node may split",
        TypeConverters.toInt,
    )
    criterion = Param(
        Params._dummy(),
        "criterion",
        "gain formula: joint or conditional",
        TypeConverters.toString,
    )
    domains = Param(
        Params._dummy(),
        "domains",
        "values that get a branch, per input column; None for those seen",
    )
    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "for a value without a branch: error fails the job, keep predicts null",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            threshold=DEFAULT_THRESHOLD,
            criterion=JOINT,
            domains=None,
            handleInvalid="error",
        )


class ID3Classifier(
    Estimator, _ID3Params, DefaultParamsReadable, DefaultParamsWritable
):
    """A multiway decision tree classifier. Inputs and label may be of any atomic type and are compared as strings.

    See `TreeSpec` for the parameters. Note that the default criterion is not the standard information gain.
    """

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        labelCol: str = "label",
        predictionCol: str = "prediction",
        threshold: int = DEFAULT_THRESHOLD,
        criterion: str = JOINT,
        domains: Mapping[str, Sequence[str]] | None = None,
        handleInvalid: str = "error",
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            labelCol=labelCol,
            predictionCol=predictionCol,
            threshold=threshold,
            criterion=criterion,
            domains=domains,
            handleInvalid=handleInvalid,
        )

    def _fit(self, dataset: DataFrame) -> "ID3Model":
        tree_params = {
            name: self.getOrDefault(name)
            for name in ("threshold", "criterion", "domains")
        }
        spec = TreeSpec(self.getLabelCol(), self.getInputCols(), **tree_params)
        return self._copyValues(ID3Model(materialize(fit(dataset, spec))))


class ID3Model(Model, _ID3Params, DefaultParamsReadable, DefaultParamsWritable):
    """A trained tree. `nodes` is its node table, and `transform` adds the predicted label as a string column."""

    def __init__(self, nodes: DataFrame | None = None):
        super().__init__()
        self.nodes = nodes

    @property
    def rules(self) -> DataFrame:
        """The tree as one human-readable rule per leaf."""
        return analysis.rules(self.nodes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getHandleInvalid() not in _MISSING_BRANCH_EXPRS:
            raise ValueError(
                f"handleInvalid must be one of {list(_MISSING_BRANCH_EXPRS)}"
            )
        routed = route_rows(
            dataset,
            self.nodes.select("path", "split_attribute", "prediction"),
            self.getInputCols(),
        )
        prediction_expr = f"IF({AT_LEAF}, node.prediction, {_MISSING_BRANCH_EXPRS[self.getHandleInvalid()]})"
        return routed.withColumn(self.getPredictionCol(), expr(prediction_expr)).drop(
            "node"
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.nodes.write.parquet(f"{path}/nodes")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ID3Model:
        model = super().load(path)
        model.nodes = self.sparkSession.read.parquet(f"{path}/nodes")
        return model
