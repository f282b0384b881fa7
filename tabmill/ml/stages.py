"""Pipeline stages that prepare features. A fitted pipeline of them can be saved and loaded."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tabmill.functions.expressions import Names, as_list, cols
from tabmill.operators.cleaning import fill_constant
from tabmill.operators.columns import columns_of_type
from tabmill.operators.encoding import Vocabulary
from tabmill.operators.features import multiply_columns, product_pairs
from tabmill.operators.scaling import column_means, impute_mean

FEATURES = "features"


class ColumnsStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that takes its parameters as keywords and is saved through them."""

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)


class PairProducts(ColumnsStage, HasOutputCols, Transformer):
    """Multiplies each of ``inputCols`` by the column at the same place in ``factorCols``."""

    factorCols = Param(
        Params._dummy(), "factorCols", "second factors", TypeConverters.toListString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = zip(
            self.getInputCols(), self.getOrDefault(self.factorCols), strict=True
        )
        return multiply_columns(
            dataset, dict(zip(self.getOutputCols(), pairs, strict=True))
        )


def product_stage(
    pairs: Sequence[tuple[str, str]], output_columns: Names
) -> PairProducts:
    """A stage that adds the product of each pair of columns."""
    firsts = [first for first, _ in pairs]
    seconds = [second for _, second in pairs]
    return PairProducts(
        inputCols=firsts, factorCols=seconds, outputCols=as_list(output_columns)
    )


def square_stage(columns: Names, output_columns: Names) -> PairProducts:
    """A stage that adds the square of each column."""
    return product_stage([(name, name) for name in as_list(columns)], output_columns)


class MeanImputerModel(ColumnsStage, Model):
    """Adds ``imputed_<name>`` for each of ``inputCols``, with the learned mean in its gaps."""

    means = Param(
        Params._dummy(),
        "means",
        "fill value of each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = zip(self.getInputCols(), self.getOrDefault(self.means), strict=True)
        return impute_mean(dataset, dict(means))


class MeanImputer(ColumnsStage, Estimator):
    """Learns column means. A column without values is filled with 0, where MLlib's ``Imputer`` fails."""

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        means = column_means(dataset, self.getInputCols())
        return MeanImputerModel(
            inputCols=list(means), means=[mean or 0.0 for mean in means.values()]
        )


class CategoryIndexerModel(ColumnsStage, HasOutputCols, Model):
    """Adds the learned code of each text. Null and unseen text get 0, the code of the most frequent one."""

    def __init__(self, vocabulary: Vocabulary | None = None, **params: object):
        super().__init__(**params)
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = dict(zip(self.getInputCols(), self.getOutputCols(), strict=True))
        return fill_constant(
            self.vocabulary.encode(dataset, outputs), dict.fromkeys(outputs.values(), 0)
        )

    def write(self) -> DefaultParamsWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.entries.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexerModel:
        model = super().load(path)
        model.vocabulary = Vocabulary(
            self.sparkSession.read.parquet(f"{path}/vocabulary")
        )
        return model


class CategoryIndexer(ColumnsStage, HasOutputCols, Estimator):
    """Learns codes by falling frequency. The vocabulary stays a table, so its size is not limited."""

    def _fit(self, dataset: DataFrame) -> CategoryIndexerModel:
        vocabulary = Vocabulary.fit(dataset, self.getInputCols(), by_frequency=True)
        return self._copyValues(CategoryIndexerModel(vocabulary))


def assemble_features(columns: Names) -> VectorAssembler:
    """A stage that packs numeric columns into the vector ``features``."""
    return VectorAssembler(inputCols=cols(columns), outputCol=FEATURES)


def feature_pipeline(df: DataFrame, exclude: Names) -> Pipeline:
    """A pipeline that makes a vector without gaps from the numeric and text columns not in ``exclude``.

    The vector holds the products of every two filled numbers, their squares, the numbers, and the text codes.
    """
    numbers = columns_of_type(df, "numeric", exclude)
    texts = columns_of_type(df, "string", exclude)
    filled = [f"imputed_{name}" for name in numbers]
    squares = [f"{name}_squared" for name in filled]
    codes = [f"{name}_index" for name in texts]
    products = product_pairs(filled)
    return Pipeline(
        stages=[
            MeanImputer(inputCols=numbers),
            CategoryIndexer(inputCols=texts, outputCols=codes),
            product_stage(list(products.values()), products),
            square_stage(filled, squares),
            assemble_features([*products, *squares, *filled, *codes]),
        ]
    )
